"""Recover the registration numbers dropped by a claim feed, using the claims' matching cases."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    when,
)

from martwright.functions import alias_columns
from martwright.functions.text import (
    truncate_text,
    normalize_text,
    matches_code,
    list_line,
    null_if_blank,
)
from martwright.operators.joins import semi_join, anti_join, skew_join
from martwright.plans.claims.cases import APPOINTMENT, CASE_ATTRIBUTES, is_record_kind

# Tags and registration numbers extracted from the case store are truncated to this many characters.
FIELD_WIDTH = 20

# Reasons a case cannot supply a registration number, in evaluation order.
REJECTION_REASONS = (
    "wrong_type",
    "missing_attribute",
    "other_client",
    "no_insured",
    "blank_number",
)
_QUALIFIED_INDEX = REJECTION_REASONS.index("blank_number")


@dataclass(frozen=True)
class RecoveryRules:
    """Criteria for the claims that need a registration number and the cases that may supply one."""

    source_id: int = 26
    case_type: str = APPOINTMENT
    client: str = "KSTL"
    required_attributes: tuple[str, ...] = CASE_ATTRIBUTES
    client_attribute: str = "CLIENT_CODE"
    number_attribute: str = "REG_NUMBER"

    def is_missing(self) -> Column:
        """Return a predicate for this feed's claims with a null ``reg_num``. Blanks are not missing."""
        return (
            col("claim_source_id").eqNullSafe(self.source_id) & col("reg_num").isNull()
        )


def normalize_reg_number(column: str) -> Column:
    """Truncate and normalize a registration number for matching, returning null if it is blank."""
    return null_if_blank(normalize_text(truncate_text(column, FIELD_WIDTH)))


def _extract_reg_numbers(store: DataFrame, rules: RecoveryRules) -> DataFrame:
    number_rows = store.filter(is_record_kind("case_prop", rules.number_attribute))
    return (
        number_rows.select(
            "source_id", normalize_reg_number("pak_value").alias("number")
        )
        .dropna()
        .distinct()
    )


def _validate_cases(
    store: DataFrame, rules: RecoveryRules, claims: DataFrame | None
) -> DataFrame:
    """Return each case's ``tag``, ``short_tag`` and the index of its first failed check (``obstacle``).

    If ``claims`` is given, only cases matching a claim with a missing number are included. The checks
    on a case's rows run in one aggregation, so repeated attributes and relations cause no fan-out.
    """
    cases = store.filter(is_record_kind("case")).select(
        "source_id",
        *alias_columns(
            tag=normalize_text("pak_value"),
            short_tag=normalize_text(truncate_text("pak_value", FIELD_WIDTH)),
            right_type=matches_code("type_id", rules.case_type),
        ),
    )
    if claims is not None:
        claim_tags = claims.filter(rules.is_missing()).select(
            normalize_text("form_id").alias("tag")
        )
        cases = semi_join(cases, claim_tags, ["tag"])

    attribute_filters = [
        is_record_kind("case_prop", name) for name in rules.required_attributes
    ]
    is_client = is_record_kind("case_prop", rules.client_attribute) & matches_code(
        "pak_value", rules.client
    )
    case_flags = (
        store.filter(matches_code("record_kind", "case_prop", "relation"))
        .groupBy("source_id")
        .agg(
            *alias_columns(
                complete=reduce(and_, map(F.max, attribute_filters), lit(True)),
                right_client=F.max(is_client),
                has_insured=F.max(is_record_kind("relation", "INSURED")),
            )
        )
    )
    checks = ("right_type", "complete", "right_client", "has_insured")
    when_clauses = " ".join(
        f"WHEN {check} IS NOT TRUE THEN {index}" for index, check in enumerate(checks)
    )
    return skew_join(cases.distinct(), case_flags, ["source_id"], "left").withColumn(
        "obstacle", expr(f"CASE {when_clauses} ELSE {_QUALIFIED_INDEX} END")
    )


def get_qualified_reg_numbers(
    store: DataFrame, rules: RecoveryRules, claims: DataFrame | None = None
) -> DataFrame:
    """Return each ``number`` of the qualifying cases, with the case's ``tag`` and ``short_tag``."""
    qualified_cases = _validate_cases(store, rules, claims).filter(
        col("obstacle") == _QUALIFIED_INDEX
    )
    return skew_join(qualified_cases, _extract_reg_numbers(store, rules), ["source_id"])


def recover_reg_numbers(
    claims: DataFrame, store: DataFrame, rules: RecoveryRules
) -> DataFrame:
    """Return the distinct ``case_tag`` and ``registration`` pairs found for claims missing a number."""
    reg_numbers = get_qualified_reg_numbers(store, rules, claims)
    return (
        reg_numbers.selectExpr("short_tag AS case_tag", "number AS registration")
        .distinct()
        .withColumn("patch_line", list_line("case_tag", "registration"))
    )


def get_unambiguous_reg_numbers(pairs: DataFrame) -> DataFrame:
    """Given (tag, number) rows, return the tags with one distinct number as ``form`` and ``reg_num``."""
    return (
        pairs.toDF("form", "number")
        .groupBy("form")
        .agg(*alias_columns(reg_num=F.min("number"), highest=F.max("number")))
        .filter("reg_num = highest")
        .drop("highest")
    )


def classify_repair_outcomes(
    claims: DataFrame, store: DataFrame, rules: RecoveryRules
) -> DataFrame:
    """Classify each claim missing a number. Rejection reasons come from the case closest to qualifying."""
    validated_cases = _validate_cases(store, rules, claims).select("tag", "obstacle")
    reg_numbers = get_qualified_reg_numbers(store, rules, claims).select(
        "tag", "obstacle", "number"
    )
    tag_summary = (
        validated_cases.unionByName(reg_numbers, allowMissingColumns=True)
        .groupBy("tag")
        .agg(
            *alias_columns(
                obstacle=F.max("obstacle"), number_count=count_distinct("number")
            )
        )
    )
    outcome = (
        when(col("obstacle").isNull(), "no_case")
        .when(col("number_count") == 1, "recovered")
        .when(col("number_count") > 1, "conflict")
        .otherwise(get(lit(list(REJECTION_REASONS)), "obstacle"))
    )
    missing = claims.filter(rules.is_missing()).withColumn(
        "tag", normalize_text("form_id")
    )
    return skew_join(missing, tag_summary, ["tag"], "left").select(
        "claim_id",
        "form_id",
        *alias_columns(outcome=outcome, number_count=coalesce("number_count", lit(0))),
    )


def find_reg_number_mismatches(
    claims: DataFrame, store: DataFrame, rules: RecoveryRules
) -> DataFrame:
    """Return the claims whose registration number matches none of those recorded on their form's cases."""
    cases = store.filter(is_record_kind("case")).select(
        "source_id", normalize_text("pak_value").alias("tag")
    )
    known_numbers = skew_join(
        cases.dropna().distinct(), _extract_reg_numbers(store, rules), ["source_id"]
    )
    known_numbers = known_numbers.select("tag", "number").distinct()
    tag_summary = known_numbers.groupBy("tag").agg(
        *alias_columns(known_count=count("*"), lowest_known=F.min("number"))
    )
    normalized = claims.withColumns(
        {"tag": normalize_text("form_id"), "number": normalize_reg_number("reg_num")}
    )
    unmatched = anti_join(
        normalized.dropna(subset=["tag", "number"]), known_numbers, ["tag", "number"]
    )
    return skew_join(unmatched, tag_summary, ["tag"]).select(
        "claim_id", "form_id", "reg_num", "known_count", "lowest_known"
    )
