"""Entry points of the claim-repair and case-store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.text import list_line
from martwright.plans.claims import cases, recovery
from martwright.plans.claims.recovery import RecoveryRules
from martwright.plans.claims.repair import OUTCOME_DDL, Patch, StoredClaims
from martwright.sources.catalog import CASE_STORE, CLAIMS
from martwright.sources.published import OutputFolder
from martwright.sources.tables import create_local_df, read_tables

DEFAULT_RULES = RecoveryRules()


def claims_missing(
    spark: SparkSession, data_dir: str, source_id: int = DEFAULT_RULES.source_id
) -> DataFrame:
    """List the claims from one feed that have no registration number."""
    missing = CLAIMS.read(spark, data_dir).filter(RecoveryRules(source_id).is_missing())
    return missing.select(
        "claim_id", "form_id", list_line("form_id").alias("list_line")
    )


def claims_recover(
    spark: SparkSession, data_dir: str, rules: RecoveryRules = DEFAULT_RULES
) -> DataFrame:
    """Look up missing registration numbers in the case store.

    ``rules`` specifies the feed, case type, client and required case attributes.
    """
    return recovery.recover_reg_numbers(
        *read_tables(spark, data_dir, CLAIMS, CASE_STORE), rules
    )


def claims_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: RecoveryRules = DEFAULT_RULES,
    expected_rows: int | None = None,
) -> DataFrame:
    """Backfill missing registration numbers in a single update guarded by a row count check.

    The update is committed only if it affects exactly ``expected_rows`` claims, which defaults to a
    count taken beforehand. Writes the count and outcome to ``patch_log`` and returns the stored claims.
    """
    extract, store = read_tables(spark, data_dir, CLAIMS, CASE_STORE)
    claims = StoredClaims(OutputFolder(spark, output_dir), extract)
    recovered = recovery.recover_reg_numbers(claims.read(), store, rules)
    claims.apply(recovered.select("case_tag", "registration"), expected_rows)
    return claims.read()


def claims_patch(
    spark: SparkSession,
    data_dir: str,
    patch: Patch,
    expected_rows: int,
    output_dir: str | None = None,
) -> DataFrame:
    """Apply (form, number) pairs only if they affect exactly the expected number of claims."""
    claims = StoredClaims(OutputFolder(spark, output_dir), CLAIMS.read(spark, data_dir))
    return create_local_df(spark, [claims.apply(patch, expected_rows)], OUTCOME_DDL)


def claims_repair_outcomes(
    spark: SparkSession, data_dir: str, rules: RecoveryRules = DEFAULT_RULES
) -> DataFrame:
    """Report whether each claim's missing registration number is recoverable, and the reason if not."""
    return recovery.classify_repair_outcomes(
        *read_tables(spark, data_dir, CLAIMS, CASE_STORE), rules
    )


def claims_registration_mismatches(
    spark: SparkSession, data_dir: str, rules: RecoveryRules = DEFAULT_RULES
) -> DataFrame:
    """Find the claims from any feed whose registration number does not match the case store."""
    return recovery.find_reg_number_mismatches(
        *read_tables(spark, data_dir, CLAIMS, CASE_STORE), rules
    )


def case_required_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the five required attributes of each case into columns. Repeated attributes fan out rows."""
    return cases.required_attributes(CASE_STORE.read(spark, data_dir))


def case_optional_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attach the optional attributes of each case and its insured, keeping cases that lack them."""
    return cases.get_optional_attributes(CASE_STORE.read(spark, data_dir))


def case_related_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the typed relations from each case to its insured, facility and physician."""
    return cases.get_related_entities(CASE_STORE.read(spark, data_dir))


def facility_case_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointment cases, insureds and physicians per facility and month."""
    return cases.aggregate_facility_caseload(CASE_STORE.read(spark, data_dir))


def case_link_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cases that are connected through shared insureds, so they are handled together."""
    return cases.find_linked_case_groups(CASE_STORE.read(spark, data_dir))


def check_case_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned attributes and relations, which no job can reach as their case or entity is missing."""
    return cases.find_dangling_references(CASE_STORE.read(spark, data_dir))
