"""Job entry points for insurance policy reports and data quality checks."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import as_date
from martwright.plans.policies.book import (
    VERSION_KEY,
    with_member_keys,
    with_product_keys,
    with_version_keys,
)
from martwright.plans.policies.members import (
    STAGED_MEMBERS,
    join_dependants_to_primaries,
    find_outdated_card_holders,
    count_in_force_by_month,
    get_latest_insureds,
    with_failed_columns,
)
from martwright.plans.policies.versions import (
    count_broken_references,
    changed_terms,
    find_family_roots,
    find_period_problems,
)
from martwright.sources.catalog import (
    AGENTS,
    POLICY_MEMBERS,
    POLICY_PRODUCTS,
    POLICY_VERSIONS,
)
from martwright.sources.published import OutputFolder
from martwright.sources.tables import read_tables


def stage_typed_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stage member rows with the roster schema and return the rows that fail validation.

    Each row is written to either ``staged_members`` or ``rejected_members``; values are never truncated.
    """
    validated = with_failed_columns(POLICY_MEMBERS.read(spark, data_dir))
    published = OutputFolder(spark, output_dir).publish_all(
        staged_members=STAGED_MEMBERS.conform(validated.filter("failed_columns = ''")),
        rejected_members=validated.filter("failed_columns <> ''"),
    )
    return published["rejected_members"].select(
        "party_id", "cert_nbr", "seq_nbr", "insrd_id", "failed_columns"
    )


def latest_version_insureds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the insureds on the latest version of each certificate."""
    members, versions = read_tables(spark, data_dir, POLICY_MEMBERS, POLICY_VERSIONS)
    insureds = get_latest_insureds(
        with_member_keys(members), with_version_keys(versions)
    )
    return insureds.select(*VERSION_KEY, "party_id", "insrd_id", "person.name")


def dependant_primaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each dependant to their primary insured and flag coverage that extends past the primary's."""
    return join_dependants_to_primaries(
        with_member_keys(POLICY_MEMBERS.read(spark, data_dir))
    )


def members_in_force(
    spark: SparkSession,
    data_dir: str,
    first_month: date | str = "2013-01-01",
    last_month: date | str = "2018-02-01",
) -> DataFrame:
    """Count the members and certificates in force at the start of each month, per product."""
    members, versions = read_tables(spark, data_dir, POLICY_MEMBERS, POLICY_VERSIONS)
    return count_in_force_by_month(
        with_member_keys(members),
        with_version_keys(versions),
        as_date(first_month),
        as_date(last_month),
    )


def policy_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the certificate versions whose printed terms changed, requiring a card reissue."""
    return changed_terms(with_version_keys(POLICY_VERSIONS.read(spark, data_dir)))


def card_reissue_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members whose card shows terms that changed in a later version."""
    members, versions = read_tables(spark, data_dir, POLICY_MEMBERS, POLICY_VERSIONS)
    return find_outdated_card_holders(
        with_member_keys(members), changed_terms(with_version_keys(versions))
    )


def check_validity_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps, overlaps and reversed periods between consecutive versions of a certificate."""
    return find_period_problems(
        with_version_keys(POLICY_VERSIONS.read(spark, data_dir))
    )


def check_policy_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan foreign keys in the policy tables, which silently drop cards or blank their fields."""
    versions, members, products, agents = read_tables(
        spark, data_dir, POLICY_VERSIONS, POLICY_MEMBERS, POLICY_PRODUCTS, AGENTS
    )
    return count_broken_references(
        with_version_keys(versions),
        with_member_keys(members),
        with_product_keys(products),
        agents,
    )


def certificate_family_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each certificate's root master certificate, reporting broken references and cycles."""
    return find_family_roots(with_version_keys(POLICY_VERSIONS.read(spark, data_dir)))
