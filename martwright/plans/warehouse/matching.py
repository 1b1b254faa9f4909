"""Duplicate detection using the warehouse's text comparison rules."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from martwright.functions.text import (
    COLLATIONS,
    normalize_text,
    collate_by_language,
    null_if_blank,
    encode_arabic_diacritics,
)
from martwright.operators.integrity import with_duplicate_groups


def find_duplicate_customers(customers: DataFrame) -> DataFrame:
    """Return customers who share a birth date, first name and last name with another customer."""
    candidates = customers.dropna(subset=["birth_date", "first_name", "last_name"])
    match_keys = [
        "birth_date",
        normalize_text("first_name"),
        normalize_text("last_name"),
    ]
    return with_duplicate_groups(candidates, "customer_key", match_keys).select(
        "customer_key", "first_name", "last_name", "group_key", "group_size"
    )


def group_equal_descriptions(products: DataFrame) -> DataFrame:
    """Group all non-blank descriptions by equality under their language's collation.

    A column has one collation, so each language gets a key column that is null for the others. All
    languages are then grouped in one pass.
    """
    descriptions = (
        products.select(
            "product_key",
            *(
                null_if_blank(f"{language}_description").alias(language)
                for language in COLLATIONS
            ),
        )
        .unpivot("product_key", list(COLLATIONS), "language", "description")
        .filter("description IS NOT NULL")
    )
    match_keys = [
        collate_by_language(
            when(col("language") == language, col("description")), language
        )
        for language in COLLATIONS
    ]
    arabic_description = when(col("language") == "arabic", col("description"))
    match_keys.append(
        collate_by_language(encode_arabic_diacritics(arabic_description), "arabic")
    )
    return with_duplicate_groups(
        descriptions, "product_key", match_keys, min_size=1
    ).select("language", "product_key", "group_key", "group_size")
