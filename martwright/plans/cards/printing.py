"""Join member, version and agent fields into printable ID cards."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    greatest,
    inline_outer,
    lit,
    struct,
    to_date,
)

from martwright.functions import alias_columns
from martwright.functions.dates import format_card_date, format_day_first_date
from martwright.functions.text import fixed_width_id, matches_code
from martwright.operators.integrity import find_duplicate_keys, with_duplicate_groups
from martwright.operators.joins import (
    semi_join,
    bloom_prefilter,
    range_partitioned_join,
    skew_join,
)
from martwright.plans.cards import roster, terms
from martwright.plans.cards.agents import agent_blocks
from martwright.plans.cards.requests import resolve_requested_parties
from martwright.plans.cards.sources import CardSources
from martwright.plans.policies.book import CERTIFICATE_KEY, IS_INSURED
from martwright.session import run_concurrently
from martwright.sources.scratch import coalesce_if_small, materialize

# The care network requires member IDs of exactly this many digits.
MEMBER_ID_WIDTH = 11

# Field order and spelling must match what the document service expects.
CARD_FIELDS = """
    insured_party_id insured_id certificate_number certificate_sequence product_code plan
    area_of_cover app_type insured_type certificate_effective_date certificate_expire_date
    plan_effective_date network_effective_date certificate_product_code certificate_group_id
    certificate_currency certificate_deductible insured_group_name primary_insured_id member_id
    insured_name insured_dob insured_gender insured_external_id insured_certificate_effective_date
    insured_certifcate_expiration_date primary_insured_name primary_insured_external_id
    primary_insured_dob primary_insured_gender primary_insured_certificate_effective_date
    primary_insured_certificate_expiration_date insured_ssn_passport agent_name agent_address_line1
    agent_address_line2 agent_address_city agent_address_state agent_address_country
    agent_address_postal_code agent_phone agent_fax agent_email agent_url agent_phone_extension
    document_filename area_of_cover_description_full sub_plan group_number
    certificate_original_effective_date can_send_id_card
""".split()

_CARD_VERSION = [CERTIFICATE_KEY, "certificate_sequence"]
_HAS_RIVAL_TERMS = "size(terms) > 1"

# Roster columns that build_member_fields passes through because the card logic needs their raw values.
UNPRINTED = ("id_card_indicator",)


def _expand_identity_variants(roster_df: DataFrame, persons: DataFrame) -> DataFrame:
    """Return each roster row plus a copy for every other gender and passport recorded for its member.

    Rows already include their own identity values, so only members with conflicting person records
    are shuffled to look up the other variants.
    """
    join_keys = ["insured_id"]
    identity = struct(*roster.IDENTITY_COLUMNS)
    identities = persons.selectExpr("insrd_id AS insured_id", "person.*").select(
        *join_keys, *roster.IDENTITY_COLUMNS
    )
    conflicting_ids = materialize(find_duplicate_keys(identities.distinct(), join_keys))
    members, records = (
        bloom_prefilter(df, conflicting_ids, join_keys)
        for df in (roster_df, identities)
    )
    records = records.distinct().select(*join_keys, identity.alias("record"))
    variants = skew_join(members, records, join_keys).filter(col("record") != identity)
    return roster_df.unionByName(
        variants.drop(*roster.IDENTITY_COLUMNS).select("*", "record.*").drop("record")
    )


def build_member_fields(
    sources: CardSources, roster_df: DataFrame, carried: Sequence[str] = ("request_id",)
) -> DataFrame:
    """Return the names, IDs and dates of the member and primary insured for each roster row.

    IDs and dates keep their native types to reduce later shuffle sizes; see ``format_member_fields``.
    Each lookup is deduplicated on the fields it adds, so the result is distinct without shuffling
    the wide rows. The primary's dates come from the member's own version, so they are normally null
    for a global dependant, whose primary is on another certificate.
    """
    primary_persons = sources.persons.selectExpr(
        "insrd_id AS master_insured_id",
        "struct(person.name, person.dob, person.gender) AS master",
    )
    primary_cover = sources.members.filter(IS_INSURED).select(
        CERTIFICATE_KEY,
        *alias_columns(
            sequence_number="seq_nbr",
            master_insured_id="insrd_id",
            master_external_id="ext_id",
            master_from=to_date("effect_dt"),
            master_until=to_date("expire_dt"),
        ),
    )
    # Look up each primary once per version, by key only. Fields stay null if there is no person record.
    join_keys = [CERTIFICATE_KEY, "sequence_number", "master_insured_id"]
    primary_refs = roster_df.filter("master_insured_id IS NOT NULL").select(*join_keys)
    primaries = primary_refs.distinct()
    for lookup, keys, how in (
        (primary_cover, join_keys, "left"),
        (primary_persons, ["master_insured_id"], "inner"),
    ):
        primaries = skew_join(
            primaries, bloom_prefilter(lookup, primary_refs, keys).distinct(), keys, how
        )
    roster_df = _expand_identity_variants(roster_df, sources.persons)
    dependants = skew_join(
        roster_df.filter("master_insured_id IS NOT NULL"), primaries, join_keys, "left"
    )
    roster_df = dependants.unionByName(
        roster_df.filter("master_insured_id IS NULL"), allowMissingColumns=True
    )
    return roster_df.select(
        *carried,
        *alias_columns(
            insured_party_id="party_id",
            insured_id="insured_id",
            certificate_number=CERTIFICATE_KEY,
            certificate_sequence="sequence_number",
            insured_type="insured_type",
            insured_group_name="group_name",
            primary_insured_id="master_insured_id",
            member_id=coalesce("master_insured_id", "insured_id"),
            insured_name="name",
            insured_dob="date_of_birth",
            insured_gender="gender",
            insured_external_id="external_id",
            insured_certificate_effective_date=to_date("effective_date"),
            insured_certifcate_expiration_date=to_date("expire_date"),
            primary_insured_name="master.name",
            primary_insured_external_id="master_external_id",
            primary_insured_dob="master.dob",
            primary_insured_gender="master.gender",
            primary_insured_certificate_effective_date="master_from",
            primary_insured_certificate_expiration_date="master_until",
            insured_ssn_passport="ssn_passport",
        ),
        *UNPRINTED,
    )


def format_member_fields(df: DataFrame) -> DataFrame:
    """Format the IDs and dates from ``build_member_fields`` as strings for printing."""
    insured_id = expr("coalesce(insured_external_id, string(insured_id))")
    primary_id = expr(
        "coalesce(primary_insured_external_id, string(primary_insured_id))"
    )
    insured_date_cols = (
        "insured_certificate_effective_date",
        "insured_certifcate_expiration_date",
    )
    primary_date_cols = (
        f"primary_insured_certificate_{date_type}_date"
        for date_type in ("effective", "expiration")
    )
    return df.withColumns(
        {
            "insured_id": insured_id,
            "primary_insured_id": coalesce(primary_id, insured_id),
            "member_id": fixed_width_id("member_id", MEMBER_ID_WIDTH),
            **{name: format_card_date(name) for name in insured_date_cols},
            **{name: format_day_first_date(name) for name in primary_date_cols},
        }
    )


def build_version_fields(variants: DataFrame) -> DataFrame:
    """Compute version-level card fields once per version, with the agent ID but no agent details."""
    for name in ("terms", "printed", "cover"):
        variants = variants.withColumn(name, explode(name))
    is_group = matches_code("terms.certificate_type", "GROUP")
    return variants.select(
        *_CARD_VERSION,
        "printed.*",
        "cover.*",
        *alias_columns(
            agent_id="terms.agent_id",
            network_from=to_date("terms.plan_effective_date"),
            honours_opt_out=is_group & ~matches_code("terms.invoice_frequency", "E"),
        ),
    )


class CardRequestResult(NamedTuple):
    """The ``cards`` for served requests, and the ``rejects`` with their rejection reasons."""

    cards: DataFrame
    rejects: DataFrame


class PartyCards(NamedTuple):
    """Precomputed ``cards`` for every party, and the ``conflicts`` that cause requests to be rejected.

    Conflicts are keyed by certificate and party; a null party applies to the entire certificate.
    """

    cards: DataFrame
    conflicts: DataFrame


def _materialize_compact(df: DataFrame) -> DataFrame:
    return coalesce_if_small(materialize(df))


def _materialize_entries_and_variants(
    sources: CardSources, build_entries: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Compute and materialize roster entries and version variants concurrently."""
    return run_concurrently(
        sources.versions.sparkSession,
        lambda: _materialize_compact(build_entries()),
        lambda: _materialize_compact(
            terms.collect_version_variants(sources.versions, sources.products)
        ),
    )


def _cards(joined: DataFrame, *keys: str) -> DataFrame:
    """Build printable cards from members already joined to their version fields and agent block."""
    opted_out = col("honours_opt_out") & (col("id_card_indicator") == 0)
    network_effective_date = greatest(
        "insured_certificate_effective_date", "network_from"
    )
    cards = joined.withColumns(
        {
            "network_effective_date": format_card_date(network_effective_date),
            "agent_name": coalesce("agent_name", lit("")),
            "can_send_id_card": coalesce(~opted_out, lit(True)),
        }
    )
    return format_member_fields(cards).select(*keys, *CARD_FIELDS)


def _join_by_bucket(
    sources: CardSources, roster_df: DataFrame, variants: DataFrame, bucket: Column
) -> DataFrame:
    """Join members to their versions and agents, ordered by the certificate's ``bucket``.

    The agent lookup shuffles only the version keys, so the version fields are shuffled just once.
    """
    agent_ids = variants.selectExpr(
        *_CARD_VERSION, "explode(array_distinct(terms.agent_id)) AS agent_id"
    )
    agents = skew_join(agent_ids, agent_blocks(sources.agents), ["agent_id"])
    members = build_member_fields(sources, roster_df, carried=())
    versions = build_version_fields(variants)
    member_version_keys = roster_df.select(CERTIFICATE_KEY, "sequence_number").toDF(
        *_CARD_VERSION
    )
    joined = range_partitioned_join(
        members, versions, _CARD_VERSION, bucket, member_version_keys, agents=agents
    )
    # Conflicting terms for the same version may reference different agents.
    matching_blocks = F.filter(
        "agents", lambda block: block.agent_id == col("agent_id")
    )
    return joined.select("*", inline_outer(matching_blocks)).drop("agents", "agent_id")


def _rejects(
    requests: DataFrame, roster_conflicts: DataFrame, term_conflicts: DataFrame
) -> DataFrame:
    """Return requests that are invalid, have roster conflicts, or whose certificate has conflicting terms."""
    flagged = requests
    for flag, key, conflicts in (
        ("rows", "request_id", roster_conflicts),
        ("terms", CERTIFICATE_KEY, term_conflicts),
    ):
        flags = conflicts.selectExpr(key, f"true AS rival_{flag}").distinct()
        flagged = skew_join(flagged, flags, [key], "left")
    reason = expr(
        "coalesce(reason, IF(rival_rows OR rival_terms, 'key_conflict', NULL))"
    )
    return _materialize_compact(
        flagged.withColumn("reason", reason)
        .select(requests.columns)
        .dropna(subset="reason")
    )


def serve(
    sources: CardSources, requests: DataFrame, match_sequence: bool = False
) -> CardRequestResult:
    """Build cards for validated requests. A rejected request never affects other requests."""
    requests = materialize(requests)
    sources = sources.for_requests(requests)
    # Only requested versions are printed, but the roster also needs the master certificates' versions.
    requested_sources = sources._replace(
        versions=bloom_prefilter(sources.versions, requests, [CERTIFICATE_KEY])
    )
    candidates, variants = _materialize_entries_and_variants(
        requested_sources,
        lambda: roster.build_candidate_roster(sources, requests, match_sequence),
    )
    rejects = _rejects(
        requests, roster.conflicts(candidates), variants.filter(_HAS_RIVAL_TERMS)
    )
    members = build_member_fields(
        sources, roster.exclude_rejected_requests(candidates, rejects)
    )
    versions = skew_join(
        build_version_fields(variants),
        agent_blocks(sources.agents),
        ["agent_id"],
        "left",
    )
    return CardRequestResult(
        _cards(skew_join(members, versions, _CARD_VERSION), "request_id"), rejects
    )


def party_cards(sources: CardSources, bucket: Column) -> PartyCards:
    """Precompute cards for all parties, clustered by the certificate's ``bucket``."""
    entries, variants = _materialize_entries_and_variants(
        sources, lambda: roster.build_party_entries(sources, sources.members)
    )
    conflicts = entries.filter("ambiguous").select(CERTIFICATE_KEY, "party_id")
    conflicts = conflicts.union(
        variants.filter(_HAS_RIVAL_TERMS).selectExpr(CERTIFICATE_KEY, "NULL")
    )
    joined = _join_by_bucket(sources, entries.filter("NOT ambiguous"), variants, bucket)
    return PartyCards(_cards(joined), conflicts.distinct())


def serve_precomputed_cards(
    precomputed: PartyCards, members: DataFrame, requests: DataFrame
) -> CardRequestResult:
    """Serve validated requests from precomputed cards, returning the same result as ``serve``."""
    parties = _materialize_compact(resolve_requested_parties(requests, members))
    roster_conflicts = semi_join(
        parties, precomputed.conflicts, [CERTIFICATE_KEY, "party_id"]
    )
    rejects = _rejects(
        requests, roster_conflicts, precomputed.conflicts.filter("party_id IS NULL")
    )
    valid_parties = roster.exclude_rejected_requests(
        parties, rejects
    ).withColumnRenamed("party_id", "insured_party_id")
    join_keys = [CERTIFICATE_KEY, "insured_party_id"]
    cards = skew_join(
        valid_parties,
        bloom_prefilter(precomputed.cards, valid_parties, join_keys),
        join_keys,
    )
    return CardRequestResult(cards.select("request_id", *CARD_FIELDS), rejects)


def compute_request_outcomes(sources: CardSources, requests: DataFrame) -> DataFrame:
    """Return each validated request's ``outcome`` with its total and withheld card counts.

    Requests are deduplicated by certificate and party list, so repeated requests for a large group
    do not cause a row explosion just to compute counts.
    """
    grouped_requests = materialize(
        with_duplicate_groups(
            requests, "request_id", [CERTIFICATE_KEY, "party_id_list"], min_size=1
        )
    )
    result = serve(sources, grouped_requests.filter("request_id = group_key"))
    counts = result.cards.groupBy("request_id").agg(
        *alias_columns(
            card_count=count("*"), held_count=count_if(~col("can_send_id_card"))
        )
    )
    outcomes = counts.unionByName(
        result.rejects.select("request_id", "reason"), allowMissingColumns=True
    )
    outcomes = outcomes.withColumnRenamed("request_id", "group_key")
    return skew_join(
        grouped_requests.drop("reason"), outcomes, ["group_key"], "left"
    ).selectExpr(
        "request_id",
        "coalesce(reason, IF(card_count IS NULL, 'no_cards', 'served')) AS outcome",
        "coalesce(card_count, 0) AS card_count",
        "coalesce(held_count, 0) AS held_count",
    )
