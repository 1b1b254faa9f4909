"""Certificate membership transformations. Members and versions need the key columns added by ``book``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from martwright.operators.census import monthly_census
from martwright.operators.integrity import BYTE_RANGE, ColumnRules
from martwright.operators.joins import filter_to_latest_version, semi_join, skew_join
from martwright.plans.policies.book import (
    CERTIFICATE_KEY,
    IS_DEPENDANT,
    IS_INSURED,
    VERSION_KEY,
)
from martwright.sources.tables import Table

# Flat member staging table for the card roster, and the validation rules its rows must pass.
STAGED_MEMBERS = Table(
    "staged_members",
    """
    party_id bigint, cert_nbr string, seq_nbr int, member_role string, ext_id string,
    insrd_id bigint, mst_insrd_id bigint, name string, dob timestamp_ntz, gender string,
    ssn_passport string, effect_dt timestamp_ntz, expire_dt timestamp_ntz, id_card_ind smallint
    """,
)
STAGING_RULES = ColumnRules(
    required=("party_id",),
    widths={"cert_nbr": 13, "ext_id": 100, "name": 100},
    ranges={"id_card_ind": BYTE_RANGE},
)


def with_failed_columns(members: DataFrame) -> DataFrame:
    """Flatten raw member rows and list the columns that violate ``STAGING_RULES`` (empty if none)."""
    flattened = members.select("*", "person.*").drop("person")
    return flattened.withColumn("failed_columns", STAGING_RULES.failed_columns())


def get_latest_insureds(members: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the insured rows on the latest version of each certificate, including duplicates."""
    return filter_to_latest_version(
        members.filter(IS_INSURED), versions, CERTIFICATE_KEY, "seq_nbr"
    )


def join_dependants_to_primaries(members: DataFrame) -> DataFrame:
    """Left join each dependant to their primary insured on the same certificate version."""
    dependants = members.filter(IS_DEPENDANT).selectExpr(
        *VERSION_KEY,
        "insrd_id AS dependant_id",
        "person.name AS dependant_name",
        "mst_insrd_id AS primary_id",
        "expire_dt",
    )
    primaries = members.filter(IS_INSURED).selectExpr(
        *VERSION_KEY,
        "insrd_id AS primary_id",
        "struct(person.name, expire_dt) AS insured",
    )
    join_keys = [*VERSION_KEY, "primary_id"]
    joined = skew_join(dependants.distinct(), primaries.distinct(), join_keys, "left")
    return joined.selectExpr(
        *VERSION_KEY,
        "dependant_id",
        "dependant_name",
        "primary_id",
        "insured.name AS primary_name",
        "insured IS NOT NULL AS primary_found",
        "insured.expire_dt IS NOT NULL AND (expire_dt IS NULL OR expire_dt > insured.expire_dt) "
        "AS outlasts_primary",
    ).distinct()


def count_in_force_by_month(
    members: DataFrame, versions: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Count distinct members and certificates in force at the start of each month, per product."""
    products = versions.select(*VERSION_KEY, "product_code").distinct()
    member_products = skew_join(
        members.filter("insrd_id IS NOT NULL"), products, VERSION_KEY
    )
    # Unpivot each row into a member row and a certificate row, so one census computes both counts.
    periods = member_products.selectExpr(
        "product_code",
        "effect_dt",
        "expire_dt",
        f"stack(2, true, string(insrd_id), false, {CERTIFICATE_KEY}) AS (is_person, counted)",
    )
    group_keys = ["product_code", "is_person"]
    census = monthly_census(
        periods,
        group_keys,
        "counted",
        "effect_dt",
        "expire_dt",
        first_month,
        last_month,
    )
    return census.groupBy("census_date", "product_code").agg(
        expr("sum(count) FILTER (WHERE is_person) AS member_count"),
        expr("sum(count) FILTER (WHERE NOT is_person) AS certificate_count"),
    )


def find_outdated_card_holders(members: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the parties on both a changed version and the previous version, with ``changed_terms``.

    Parties added in the changed version are excluded because they never held the old card.
    """
    parties = members.select(*VERSION_KEY, "party_id").dropna().distinct()
    previous_parties = parties.withColumnRenamed("seq_nbr", "previous_seq_nbr")
    card_holders = semi_join(
        skew_join(parties, changes, VERSION_KEY),
        previous_parties,
        previous_parties.columns,
    )
    return card_holders.select(*VERSION_KEY, "party_id", "changed_terms")
