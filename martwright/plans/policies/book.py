"""Normalize join keys and codes in the policy tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from martwright.functions.text import normalize_text

CERTIFICATE_KEY = "certificate_number"
VERSION_KEY = [CERTIFICATE_KEY, "seq_nbr"]

IS_INSURED = "role = 'INSURED'"
IS_DEPENDANT = "role = 'DEPENDANT'"


def with_version_keys(versions: DataFrame) -> DataFrame:
    """Add ``certificate_number``, ``master_number``, ``product_code`` and ``sold_date``."""
    return versions.withColumns(
        {
            CERTIFICATE_KEY: normalize_text("cert_nbr"),
            "master_number": normalize_text("detail.mst_cert_nbr"),
            "product_code": normalize_text("prod_cd"),
            "sold_date": coalesce("sold_dt", "create_dt"),
        }
    )


def with_member_keys(members: DataFrame) -> DataFrame:
    """Add ``certificate_number`` and ``role``."""
    return members.withColumns(
        {
            CERTIFICATE_KEY: normalize_text("cert_nbr"),
            "role": normalize_text("member_role"),
        }
    )


def with_product_keys(products: DataFrame, keep_spelling: bool = False) -> DataFrame:
    """Add ``product_code`` and ``is_global``, which is null if the product type is null.

    The raw ``prod_cd`` column is dropped unless ``keep_spelling`` is set.
    """
    derived_cols = {
        "product_code": normalize_text("prod_cd"),
        "is_global": normalize_text("prod_type") == "GLOBAL",
    }
    normalized = products.withColumns(derived_cols)
    return normalized if keep_spelling else normalized.drop("prod_cd")
