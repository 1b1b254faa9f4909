"""Source policy tables for cards, either in full or filtered to the requested certificates."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from martwright.operators.joins import semi_join
from martwright.plans.policies.book import (
    CERTIFICATE_KEY,
    with_member_keys,
    with_product_keys,
    with_version_keys,
)
from martwright.session import run_concurrently
from martwright.sources.catalog import (
    AGENTS,
    POLICY_MEMBERS,
    POLICY_PRODUCTS,
    POLICY_VERSIONS,
)
from martwright.sources.scratch import materialize
from martwright.sources.tables import read_tables

# Above this ratio of versions to requests, materializing the requested subset is worth the cost.
SELECTIVE_RATIO = 20

_SOURCE_TABLES = (POLICY_VERSIONS, POLICY_MEMBERS, POLICY_PRODUCTS, AGENTS)


def select_insured_ids(members: DataFrame) -> DataFrame:
    return members.select(explode(array("insrd_id", "mst_insrd_id")).alias("insrd_id"))


class CardSources(NamedTuple):
    """Versions, members and products with join keys, plus all members' ``person`` records and agents."""

    versions: DataFrame
    members: DataFrame
    products: DataFrame
    persons: DataFrame
    agents: DataFrame
    is_whole: bool = True

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> CardSources:
        versions, members, products, agents = read_tables(
            spark, data_dir, *_SOURCE_TABLES
        )
        persons = members.select("insrd_id", "person").dropna()
        keyed_tables = (
            with_version_keys(versions),
            with_member_keys(members),
            with_product_keys(products),
        )
        return cls(*keyed_tables, persons, agents)

    def for_requests(self, requests: DataFrame) -> CardSources:
        """Filter the sources to the validated ``requests`` if they are selective; otherwise return as is."""
        return (
            self.narrowed(requests)
            if self.is_whole and self.far_exceed(requests)
            else self
        )

    def far_exceed(self, requests: DataFrame) -> bool:
        request_count, version_count = run_concurrently(
            self.versions.sparkSession, requests.count, self.versions.count
        )
        return request_count * SELECTIVE_RATIO < version_count

    def narrowed(self, requests: DataFrame) -> CardSources:
        """Filter the sources to the requested certificates, their masters, and related persons and agents.

        The large tables are semi-joined to small materialized key sets, so they are never shuffled.
        """
        certificates = materialize(requests.select(CERTIFICATE_KEY).distinct())
        masters = semi_join(self.versions, certificates, [CERTIFICATE_KEY]).select(
            "master_number"
        )
        certificates = materialize(certificates.union(masters).distinct())
        versions, members = run_concurrently(
            certificates.sparkSession,
            lambda: materialize(
                semi_join(self.versions, certificates, [CERTIFICATE_KEY])
            ),
            lambda: materialize(
                semi_join(self.members, certificates, [CERTIFICATE_KEY])
            ),
        )
        persons = materialize(
            semi_join(
                self.persons, select_insured_ids(members), ["insrd_id"]
            ).distinct()
        )
        agents = semi_join(self.agents, versions, ["agent_id"])
        return CardSources(
            versions, members, self.products, persons, agents, is_whole=False
        )
