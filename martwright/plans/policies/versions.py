"""Certificate change detection, hierarchies and integrity checks. Inputs need the keys added by ``book``."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, expr, lit, struct

from martwright.functions import alias_columns
from martwright.functions.text import (
    first_matching_name,
    normalize_text,
    concat_matching_names,
)
from martwright.operators.hierarchy import find_roots
from martwright.operators.integrity import find_orphan_keys
from martwright.operators.ordering import first_per_key, with_previous_row
from martwright.plans.policies.book import CERTIFICATE_KEY, IS_INSURED, VERSION_KEY


def find_period_problems(versions: DataFrame) -> DataFrame:
    """Find reversed validity periods and gaps or overlaps between versions, skipping null dates."""
    periods = (
        versions.select(*VERSION_KEY, "effect_dt", "expire_dt").dropna().distinct()
    )
    problem = first_matching_name(
        {
            "reversed": col("expire_dt") < col("effect_dt"),
            "overlap": col("effect_dt") < col("previous.expire_dt"),
            "gap": col("effect_dt") > col("previous.expire_dt"),
        }
    )
    return (
        with_previous_row(periods, [CERTIFICATE_KEY], "seq_nbr")
        .select(
            *periods.columns,
            *alias_columns(previous_expire_dt="previous.expire_dt", problem=problem),
        )
        .filter("problem IS NOT NULL")
    )


def changed_terms(versions: DataFrame) -> DataFrame:
    """Return versions whose printed terms differ from the previous version, listing the changed terms.

    Versions stored with conflicting terms are skipped because the printed terms cannot be determined.
    """
    terms = {
        "prod_cd": "product_code",
        "curr_cd": normalize_text("curr_cd"),
        "group_name": normalize_text("group_name"),
        "agent_id": "agent_id",
        "deduct": "detail.deduct",
    }
    terms_struct = struct(*alias_columns(**terms))
    consistent_versions = (
        versions.groupBy(*VERSION_KEY)
        .agg(
            F.min(terms_struct).alias("terms"), F.max(terms_struct).alias("other_terms")
        )
        .filter("terms = other_terms")
        .drop("other_terms")
    )
    changed_names = concat_matching_names(
        {
            term: expr(f"terms.{term} IS DISTINCT FROM previous.terms.{term}")
            for term in terms
        }
    )
    return (
        with_previous_row(consistent_versions, [CERTIFICATE_KEY], "seq_nbr")
        .filter("terms <> previous.terms")
        .select(
            *VERSION_KEY,
            *alias_columns(
                previous_seq_nbr="previous.seq_nbr", changed_terms=changed_names
            ),
        )
    )


def find_family_roots(versions: DataFrame) -> DataFrame:
    """Find each certificate's hierarchy root, using the master on its latest version as its parent."""
    latest_first = [desc("seq_nbr"), asc_nulls_last("master_number")]
    latest = first_per_key(
        versions.select(*VERSION_KEY, "master_number"), [CERTIFICATE_KEY], latest_first
    )
    roots = find_roots(
        latest.selectExpr(f"{CERTIFICATE_KEY} AS node", "master_number AS parent")
    )
    return roots.withColumnsRenamed(
        {"node": CERTIFICATE_KEY, "root": "root_certificate"}
    )


def count_broken_references(
    versions: DataFrame, members: DataFrame, products: DataFrame, agents: DataFrame
) -> DataFrame:
    """Count rows with orphan foreign keys, per rule and certificate version."""
    primaries = members.filter(IS_INSURED).selectExpr(
        *VERSION_KEY, "insrd_id AS mst_insrd_id"
    )
    masters = versions.selectExpr(f"{CERTIFICATE_KEY} AS master_number")
    rules = {
        "member_version": (members, versions, VERSION_KEY),
        "member_primary": (members, primaries, [*VERSION_KEY, "mst_insrd_id"]),
        "version_master": (versions, masters, ["master_number"]),
        "version_product": (versions, products, ["product_code"]),
        "version_agent": (versions, agents, ["agent_id"]),
    }
    violations = [
        find_orphan_keys(*rule, per=VERSION_KEY).select(
            lit(name).alias("rule_name"), *VERSION_KEY, "row_count"
        )
        for name, rule in rules.items()
    ]
    return (
        reduce(DataFrame.union, violations)
        .groupBy("rule_name", CERTIFICATE_KEY, col("seq_nbr").alias("sequence_number"))
        .agg(F.sum("row_count").alias("row_count"))
    )
