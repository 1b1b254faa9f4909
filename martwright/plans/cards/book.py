"""Policy store: policy tables and precomputed cards, bucketed for lookup by certificate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, nullif

from martwright.operators.joins import skew_join
from martwright.plans.cards import printing
from martwright.plans.cards.sources import (
    SELECTIVE_RATIO,
    CardSources,
    select_insured_ids,
)
from martwright.plans.policies.book import CERTIFICATE_KEY, with_product_keys
from martwright.session import run_concurrently
from martwright.sources.catalog import (
    AGENTS,
    POLICY_MEMBERS,
    POLICY_PRODUCTS,
    POLICY_VERSIONS,
)
from martwright.sources.keyed import NUM_BUCKETS, BucketedTable, collect_keys_if_small
from martwright.sources.published import OutputFolder, PublishedTableSet
from martwright.sources.scratch import intermediates


class PolicyStore:
    """Policy tables bucketed so that a few certificates can be read without a full scan.

    All source rows and columns are retained alongside the normalized keys. Person records are also
    bucketed by insured ID, because a card may need a record found only on another certificate.
    A party's cards are independent of the request, so they are precomputed and stored too.
    """

    def __init__(self, folder: OutputFolder, buckets: int = NUM_BUCKETS) -> None:
        self.versions = BucketedTable(
            folder, POLICY_VERSIONS.name, CERTIFICATE_KEY, buckets
        )
        self._members = BucketedTable(
            folder, POLICY_MEMBERS.name, CERTIFICATE_KEY, buckets
        )
        self._persons = BucketedTable(folder, "persons", "insrd_id", buckets)
        self._agents = BucketedTable(folder, AGENTS.name, "agent_id", buckets)
        self._products = folder.table(POLICY_PRODUCTS.name)
        self._cards = BucketedTable(folder, "party_cards", CERTIFICATE_KEY, buckets)
        self._conflicts = BucketedTable(
            folder, "card_conflicts", CERTIFICATE_KEY, buckets
        )

    @classmethod
    def open(cls, output: OutputFolder) -> PolicyStore:
        return cls(PublishedTableSet(output, "policy_book").current())

    @classmethod
    def publish(
        cls, data_dir: str, output: OutputFolder, buckets: int = NUM_BUCKETS
    ) -> PolicyStore:
        """Atomically replace the store in ``output`` with the current source extracts."""
        sources = CardSources.read(output.spark, data_dir)
        products = with_product_keys(
            POLICY_PRODUCTS.read(output.spark, data_dir), keep_spelling=True
        )
        with PublishedTableSet(
            output, "policy_book"
        ).replacing() as staging_folder, intermediates():
            store = cls(staging_folder, buckets)
            run_concurrently(
                output.spark,
                partial(store._store_cards, sources),
                lambda: store.versions.append(
                    sources.versions, rows_held=sources.versions.count()
                ),
                partial(store._members.append, sources.members),
                partial(store._persons.append, sources.persons.distinct()),
                partial(store._agents.append, sources.agents),
                partial(store._products.replace, products),
            )
        return store

    def _store_cards(self, sources: CardSources) -> None:
        cards, conflicts = printing.party_cards(sources, self._cards.bucket)
        self._conflicts.append(conflicts)
        self._cards.replace_as_arranged(cards)

    def products(self) -> DataFrame:
        return self._products.read().drop("prod_cd")

    def whole(self) -> CardSources:
        versions = self.versions.read()
        members = self._members.read()
        return CardSources(
            versions,
            members,
            self.products(),
            self._persons.read(),
            self._agents.read(),
        )

    def part(self, certificates: DataFrame) -> CardSources:
        """Read ``certificates`` by normalized key, plus their masters and all related persons and agents."""
        masters = self.versions.rows_for(certificates).select("master_number")
        lookup_keys = collect_keys_if_small(certificates.union(masters))
        versions = self.versions.rows_for(lookup_keys)
        members = self._members.rows_for(lookup_keys)
        persons = self._persons.rows_for(select_insured_ids(members))
        agents = self._agents.rows_for(versions.select("agent_id"))
        return CardSources(
            versions, members, self.products(), persons, agents, is_whole=False
        )

    def serve(
        self, requests: DataFrame, match_sequence: bool = False
    ) -> printing.CardRequestResult:
        """Return cards for validated requests, using key lookups if selective and a full scan otherwise."""
        certificates = collect_keys_if_small(requests.select(CERTIFICATE_KEY))
        version_row_count = self.versions.table.notes["rows_held"]
        is_selective = (
            certificates.isLocal()
            or certificates.count() * SELECTIVE_RATIO < version_row_count
        )
        if match_sequence:
            return printing.serve(
                self.part(certificates) if is_selective else self.whole(),
                requests,
                True,
            )
        cards, conflicts, members = (
            table.rows_for(certificates) if is_selective else table.read()
            for table in (self._cards, self._conflicts, self._members)
        )
        return printing.serve_precomputed_cards(
            printing.PartyCards(cards, conflicts), members, requests
        )


def summarize_certificates(sources: CardSources) -> DataFrame:
    """Count the distinct versions, masters, products, agents, parties and persons per certificate."""
    versions = sources.versions
    for dimension, key in (
        (sources.products, "product_code"),
        (sources.agents, "agent_id"),
    ):
        dimension_keys = dimension.select(
            key, col(key).alias(f"known_{key}")
        ).distinct()
        versions = skew_join(versions, dimension_keys, [key], "left")
    version_stats = versions.groupBy(CERTIFICATE_KEY).agg(
        count_distinct("seq_nbr").alias("version_count"),
        F.max("seq_nbr").alias("latest_sequence"),
        count_distinct(nullif("master_number", CERTIFICATE_KEY)).alias("master_count"),
        count_distinct("known_product_code").alias("product_count"),
        count_distinct("known_agent_id").alias("agent_count"),
    )
    member_stats = sources.members.groupBy(CERTIFICATE_KEY).agg(
        count_distinct("party_id").alias("party_count"),
        count_distinct("insrd_id").alias("person_count"),
    )
    summary = version_stats.join(member_stats, CERTIFICATE_KEY, "full")
    return summary.fillna(
        0, [name for name in summary.columns if name.endswith("_count")]
    )
