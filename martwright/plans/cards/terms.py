"""Derive card fields from certificate versions. Versions and products must already have join keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    col,
    collect_set,
    expr,
    struct,
    when,
)

from martwright.functions import alias_columns
from martwright.functions.dates import format_card_date
from martwright.functions.lists import nulls_last, min_by_where
from martwright.functions.text import normalize_text, recode
from martwright.operators.integrity import find_duplicate_keys
from martwright.operators.joins import split_duplicate_candidates
from martwright.operators.validity import started_or_open, valid_at
from martwright.plans.policies.book import CERTIFICATE_KEY, VERSION_KEY

# IDs of the product properties printed on cards.
AREA_OF_COVER_PROP_ID = 2
PLAN_NAME_PROP_ID = 66

# The document type of the card itself.
CARD_DOCUMENT_PROP_ID = 506

# The pharmacy group that all global products share.
GLOBAL_GROUP_ID = "99990565"

# The sub-plan printed for each travel product family.
SUB_PLANS = {
    "TRIP": "Single-Trip",
    "TRIP_PLATINUM": "Platinum",
    "TRIP_MULTITRIP": "Multi-Trip",
}

PeriodPredicate = Callable[[Column, Column, Column], Column]


def join_products(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Join each version to its product, adding the product's ``areas``, ``plans`` and ``sub_plan``.

    A product's few properties are stored as arrays, so a point-in-time lookup is a row-level
    expression. A range join would instead shuffle every version on a low-cardinality product code.
    """
    derived_columns = {
        "areas": F.filter(
            "properties", lambda record: record.prop_id == AREA_OF_COVER_PROP_ID
        ),
        "plans": F.filter(
            "properties", lambda record: record.prop_id == PLAN_NAME_PROP_ID
        ),
        "sub_plan": recode("family_code", SUB_PLANS, default=""),
    }
    return versions.join(products.withColumns(derived_columns), "product_code")


def get_issued_versions(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the versions eligible for cards: those with a detail record and a known product."""
    return join_products(versions.filter("detail IS NOT NULL"), products)


def _term_columns() -> list[Column]:
    return alias_columns(
        effective_date="effect_dt",
        expire_date="expire_dt",
        plan_effective_date="detail.network_effect_dt",
        product_code="product_code",
        product_app_type=normalize_text("app_type"),
        currency_code="curr_cd",
        sold_date="sold_date",
        deductible="detail.deduct",
        agent_id="agent_id",
        certificate_type="prod_type",
        invoice_frequency="detail.pay_freq_cd",
    )


def _printed_columns() -> list[Column]:
    card_documents = F.filter(
        "cert_documents", lambda document: document.type_cd_id == CARD_DOCUMENT_PROP_ID
    )
    group_id = when(col("is_global"), GLOBAL_GROUP_ID).otherwise(
        col("detail.rx_group_id")
    )
    return alias_columns(
        product_code="product_code",
        app_type=normalize_text("app_type"),
        certificate_effective_date=format_card_date("effect_dt"),
        certificate_expire_date=format_card_date("expire_dt"),
        plan_effective_date=format_card_date("detail.network_effect_dt"),
        certificate_product_code="product_code",
        certificate_group_id=group_id,
        certificate_currency="curr_cd",
        certificate_deductible="detail.deduct",
        document_filename=array_min(card_documents["filename"]),
        sub_plan="sub_plan",
        group_number="customer_number",
        certificate_original_effective_date=format_card_date("detail.orig_dt"),
    )


def _valid_at_sale(predicate: PeriodPredicate) -> Callable[[Column], Column]:
    return lambda record: predicate(
        col("sold_date"), record.effect_dt, record.expire_dt
    )


def _pick_by_lowest_id(
    array_column: str, field: str, predicate: Callable[[Column], Column]
) -> Column:
    return min_by_where(
        array_column, field, predicate, rank=lambda record: nulls_last(record.val_id)
    )


def _cover_columns() -> list[Column]:
    def is_matching_plan(record: Column) -> Column:
        return _valid_at_sale(valid_at)(record) & (
            normalize_text(record.app_type) == normalize_text("app_type")
        )

    return alias_columns(
        plan=_pick_by_lowest_id("plans", "prop_value", is_matching_plan),
        area_of_cover=_pick_by_lowest_id(
            "areas", "prop_value", _valid_at_sale(started_or_open)
        ),
        area_of_cover_description_full=_pick_by_lowest_id(
            "areas", "prop_desc", _valid_at_sale(valid_at)
        ),
    )


def get_version_terms(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the distinct terms of each issued version. See ``find_conflicting_terms`` for their key."""
    sequence = col("seq_nbr").alias("sequence_number")
    return (
        get_issued_versions(versions, products)
        .select(CERTIFICATE_KEY, sequence, *_term_columns())
        .distinct()
    )


def find_conflicting_terms(terms: DataFrame) -> DataFrame:
    """Return the versions with more than one set of terms. Each disqualifies its whole certificate."""
    return find_duplicate_keys(terms, [CERTIFICATE_KEY, "sequence_number"])


def get_printed_terms(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Return each issued version's dates, group IDs, sub-plan and document, formatted for printing."""
    sequence = col("seq_nbr").alias("certificate_sequence")
    return (
        get_issued_versions(versions, products)
        .select(CERTIFICATE_KEY, sequence, *_printed_columns())
        .distinct()
    )


def get_cover_at_sale(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Return the plan name, area of cover and area description as of each version's sale date.

    The area uses the loose validity predicate and its description uses the strict one, matching how
    cards have always been printed. ``compare_cover_lookups`` measures how often the two disagree.
    """
    sequence = col("seq_nbr").alias("certificate_sequence")
    return (
        join_products(versions, products)
        .select(CERTIFICATE_KEY, sequence, *_cover_columns())
        .distinct()
    )


def collect_version_variants(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per version with ``terms``, ``printed`` and ``cover`` arrays.

    Each array has one element, or at most one per raw spelling of the version and product keys.
    Only potentially duplicated versions are aggregated.
    """
    is_issued = col("detail").isNotNull()
    variants = {
        "terms": when(is_issued, struct(*_term_columns())),
        "printed": when(is_issued, struct(*_printed_columns())),
        "cover": struct(*_cover_columns()),
    }
    unique_rows, duplicate_candidates = (
        df.select(*VERSION_KEY, *alias_columns(**variants))
        for df in split_duplicate_candidates(
            join_products(versions, products), VERSION_KEY
        )
    )
    unique_rows = unique_rows.withColumns(
        {name: array_compact(array(name)) for name in variants}
    )
    merged = duplicate_candidates.groupBy(*VERSION_KEY).agg(
        *(collect_set(name).alias(name) for name in variants)
    )
    return unique_rows.unionByName(merged).withColumnRenamed(
        "seq_nbr", "certificate_sequence"
    )


def compare_cover_lookups(versions: DataFrame, products: DataFrame) -> DataFrame:
    """Count matches and mismatches between the strict and loose area-of-cover lookups per product."""
    distinct_versions = versions.select(
        "cert_nbr", "seq_nbr", "product_code", "sold_date"
    ).distinct()
    lookups = join_products(distinct_versions, products).select(
        "product_code",
        *alias_columns(
            strict=array_min(F.filter("areas", _valid_at_sale(valid_at))["val_id"]),
            loose=array_min(
                F.filter("areas", _valid_at_sale(started_or_open))["val_id"]
            ),
        ),
    )
    outcomes = {
        "same_pick": "strict = loose",
        "different_pick": "strict <> loose",
        "loose_only": "strict IS NULL AND loose IS NOT NULL",
        "strict_only": "strict IS NOT NULL AND loose IS NULL",
        "no_pick": "strict IS NULL AND loose IS NULL",
    }
    return lookups.groupBy("product_code").agg(
        *(
            expr(f"count_if({condition}) AS {name}")
            for name, condition in outcomes.items()
        )
    )
