"""Entry points for the ID card jobs: the full pipeline and its individual stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.sql import register_sql_functions
from martwright.functions.text import normalize_literal, matches_code
from martwright.operators.joins import anti_join
from martwright.plans.cards import printing, roster, terms
from martwright.plans.cards.agents import agent_blocks
from martwright.plans.cards.book import PolicyStore, summarize_certificates
from martwright.plans.cards.requests import (
    find_invalid_party_lists,
    explode_party_lists,
    resolve_requested_parties,
    validate_requests,
)
from martwright.plans.cards.sources import CardSources
from martwright.plans.policies.book import (
    CERTIFICATE_KEY,
    with_member_keys,
    with_product_keys,
    with_version_keys,
)
from martwright.sources.catalog import (
    AGENTS,
    CARD_REQUESTS,
    POLICY_MEMBERS,
    POLICY_PRODUCTS,
    POLICY_VERSIONS,
)
from martwright.sources.keyed import NUM_BUCKETS
from martwright.sources.published import OutputFolder
from martwright.sources.scratch import materialize
from martwright.sources.tables import create_local_df, read_tables


def _read_versions_and_products(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    versions, products = read_tables(spark, data_dir, POLICY_VERSIONS, POLICY_PRODUCTS)
    return with_version_keys(versions), with_product_keys(products)


def policy_book_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Publish the policy tables to a bucketed store and return a summary of each certificate.

    When ``output_dir`` is passed as their ``book_dir``, the card jobs read a certificate from a single
    bucket instead of scanning the extracts. A rerun replaces the store atomically.
    """
    store = PolicyStore.publish(data_dir, OutputFolder(spark, output_dir), buckets)
    return summarize_certificates(store.whole())


def id_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    certificate: str | None = None,
    party_ids: str | None = None,
    requests: DataFrame | None = None,
    match_sequence: bool = False,
    book_dir: str | None = None,
) -> DataFrame:
    """Build the 51 printed ID card fields for a table of requests.

    Pass either ``requests`` or a single ``certificate`` with optional comma-separated ``party_ids``.
    If neither is given, the full request extract is used. Cards are written to ``id_cards``, and
    requests that cannot be served to ``rejected_requests``. Set ``match_sequence`` to also serve
    certificates whose group name or original date changed between versions. If ``book_dir`` is set,
    the policy tables are read from the policy store published there.
    """
    if certificate is not None and requests is None:
        schema = "request_id bigint, cert_nbr string, party_id_list string"
        requests = create_local_df(
            spark, [(1, certificate, party_ids)], schema
        ).coalesce(1)
    elif certificate is not None or party_ids is not None:
        raise ValueError(
            "give either requests, or a certificate with optional party_ids"
        )
    elif requests is None:
        requests = CARD_REQUESTS.read(spark, data_dir)
    if book_dir:
        result = PolicyStore.open(OutputFolder(spark, book_dir)).serve(
            validate_requests(requests), match_sequence
        )
    else:
        result = printing.serve(
            CardSources.read(spark, data_dir),
            validate_requests(requests),
            match_sequence,
        )
    published_tables = OutputFolder(spark, output_dir).publish_all(
        id_cards=result.cards, rejected_requests=result.rejects
    )
    return published_tables["id_cards"]


def id_cards_by_own_version(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    certificate: str | None = None,
    party_ids: str | None = None,
    requests: DataFrame | None = None,
    book_dir: str | None = None,
) -> DataFrame:
    """Build ID cards, joining each primary insured only to their own certificate version.

    This supports groups that were renamed between versions. Otherwise identical to ``id_cards``.
    """
    request_kwargs = {
        "certificate": certificate,
        "party_ids": party_ids,
        "requests": requests,
    }
    return id_cards(
        spark,
        data_dir,
        output_dir,
        match_sequence=True,
        book_dir=book_dir,
        **request_kwargs,
    )


def card_request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each request's outcome (served, empty or rejected) and its total and withheld card counts."""
    requests = validate_requests(CARD_REQUESTS.read(spark, data_dir))
    return printing.compute_request_outcomes(
        CardSources.read(spark, data_dir), requests
    )


def split_party_lists(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Explode each request's party list into one row per item.

    If any item is not an integer, the entire list is written to ``rejected_lists``. The
    ``split_integers`` SQL function remains registered in the session.
    """
    register_sql_functions(spark)
    requests = CARD_REQUESTS.read(spark, data_dir)
    OutputFolder(spark, output_dir).publish(
        "rejected_lists", find_invalid_party_lists(requests)
    )
    return explode_party_lists(requests)


def request_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to its listed parties, defaulting to every insured on the certificate."""
    requests, members = read_tables(spark, data_dir, CARD_REQUESTS, POLICY_MEMBERS)
    return resolve_requested_parties(
        validate_requests(requests), with_member_keys(members)
    )


def insured_roster(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    match_sequence: bool = False,
) -> DataFrame:
    """List the primary insureds and dependants for each request, one row per party and version.

    Requests with multiple candidate rows for a party and version are excluded, and the conflicts are
    written to ``roster_conflicts``.
    """
    sources = CardSources.read(spark, data_dir)
    requests = validate_requests(CARD_REQUESTS.read(spark, data_dir))
    candidates = materialize(
        roster.build_candidate_roster(sources, requests, match_sequence)
    )
    output = OutputFolder(spark, output_dir)
    conflicts = output.publish("roster_conflicts", roster.conflicts(candidates))
    return roster.exclude_rejected_requests(candidates, conflicts).drop(
        *roster.IDENTITY_COLUMNS
    )


def card_member_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the member's and the primary insured's names, IDs and dates for each requested card."""
    sources = CardSources.read(spark, data_dir)
    requests = validate_requests(CARD_REQUESTS.read(spark, data_dir))
    candidates = materialize(roster.build_candidate_roster(sources, requests))
    roster_df = roster.exclude_rejected_requests(
        candidates, materialize(roster.conflicts(candidates))
    )
    return printing.format_member_fields(
        printing.build_member_fields(sources, roster_df)
    ).drop(*printing.UNPRINTED)


def certificate_terms(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    certificate: str | None = None,
    book_dir: str | None = None,
) -> DataFrame:
    """Return the terms for every version of one certificate, or of all certificates.

    Certificates with conflicting terms for a version are excluded and written to
    ``rejected_certificates``. If ``book_dir`` is set, versions are read from the policy store there.
    """
    if book_dir:
        store = PolicyStore.open(OutputFolder(spark, book_dir))
        products = store.products()
        if certificate is None:
            versions = store.versions.read()
        else:
            versions = store.versions.rows_for(
                create_local_df(
                    spark, [(normalize_literal(certificate),)], "key string"
                )
            )
    else:
        versions, products = _read_versions_and_products(spark, data_dir)
        if certificate is not None:
            versions = versions.filter(matches_code("cert_nbr", certificate))
    candidates = terms.get_version_terms(versions, products)
    output = OutputFolder(spark, output_dir)
    rejected = output.publish(
        "rejected_certificates", terms.find_conflicting_terms(candidates)
    )
    return anti_join(candidates, rejected, [CERTIFICATE_KEY])


def card_policy_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each certificate version's dates, group IDs, sub-plan and card document."""
    return terms.get_printed_terms(*_read_versions_and_products(spark, data_dir))


def card_cover_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the plan name and area of cover as of each version's sale date."""
    return terms.get_cover_at_sale(*_read_versions_and_products(spark, data_dir))


def cover_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per product, how often the area of cover and its description come from different records."""
    return terms.compare_cover_lookups(*_read_versions_and_products(spark, data_dir))


def agent_card_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each agent's contact block: name, marketing address, phone, fax, email and URL."""
    return agent_blocks(AGENTS.read(spark, data_dir))
