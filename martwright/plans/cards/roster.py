"""Build the roster of people covered by each request.

A member row qualifies for the roster through one of three eligibility paths (the ``way`` column):

``primary``
    An insured, joined to every version of the certificate that is not global or is its own master.
``dependant``
    A dependant on a group or travel certificate, joined to their own version. Their row references
    their primary.
``global_dependant``
    An insured whose own version is global and has another certificate as its master. The primary is
    the insured on the master certificate's latest version.

A party must resolve to exactly one row per version, or its request is rejected. Checking this only
requires knowing whether the candidate rows differ, not enumerating them. The versions for each path
and the insureds of each master are therefore pre-aggregated to one row, so neither fans out the join
with members.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from martwright.functions import alias_columns
from martwright.operators.joins import (
    semi_join,
    anti_join,
    bloom_prefilter,
    split_duplicate_candidates,
    skew_join,
)
from martwright.plans.cards.requests import resolve_requested_parties
from martwright.plans.cards.sources import CardSources
from martwright.plans.cards.terms import get_issued_versions
from martwright.plans.policies.book import (
    CERTIFICATE_KEY,
    IS_DEPENDANT,
    IS_INSURED,
    VERSION_KEY,
)
from martwright.plans.policies.members import get_latest_insureds
from martwright.sources.scratch import materialize

_PLACEMENT_KEYS = [CERTIFICATE_KEY, "way", "on_version"]

# Person fields printed on a card in addition to the roster's name and date of birth.
IDENTITY_COLUMNS = ("gender", "ssn_passport")


def build_candidate_roster(
    sources: CardSources, requests: DataFrame, match_sequence: bool = False
) -> DataFrame:
    """Return ``request_id`` and the ``build_party_entries`` columns for each validated request's parties."""
    party_keys = [CERTIFICATE_KEY, "party_id"]
    parties = materialize(resolve_requested_parties(requests, sources.members))
    candidate_members = bloom_prefilter(sources.members, parties, party_keys)
    entries = build_party_entries(
        sources,
        candidate_members,
        match_sequence,
        requests if sources.is_whole else None,
    )
    return skew_join(parties, entries, party_keys).select(
        "request_id", *entries.columns
    )


def build_party_entries(
    sources: CardSources,
    members: DataFrame,
    match_sequence: bool = False,
    certificates: DataFrame | None = None,
) -> DataFrame:
    """Return one row per party and version in ``members``, flagged ``ambiguous`` if candidates conflict.

    Primaries are looked up on every version, so renaming a group makes all its primaries ambiguous.
    With ``match_sequence``, only the member's own version is used. Each row also includes the
    ``IDENTITY_COLUMNS`` of one of its member rows; these may differ without making it ambiguous.
    If ``certificates`` is given, the result is restricted to those certificates.
    """
    on_version = expr(
        "seq_nbr" if match_sequence else "IF(way = 'primary', 0, seq_nbr)"
    )
    members = members.dropna(subset=["party_id", "insrd_id", "person"]).select(
        "*", "person.*"
    )
    members = _with_eligibility_paths(members, sources.versions).withColumn(
        "on_version", on_version
    )
    entry = expr("""struct(
            ext_id AS external_id,
            insrd_id AS insured_id,
            IF(way = 'primary', 'I', 'D') AS insured_type,
            group_name,
            IF(way = 'dependant', mst_insrd_id, master_id) AS master_insured_id,
            name,
            dob AS date_of_birth,
            coalesce(first_cover, effect_dt) AS effective_date,
            expire_dt AS expire_date,
            id_card_ind AS id_card_indicator
        )""")
    is_ambiguous = expr(
        "differs OR (partly_dated AND first_cover IS DISTINCT FROM effect_dt)"
    )
    keys = [*VERSION_KEY, "party_id"]
    entries = skew_join(
        members,
        _get_member_coverage(sources, on_version, certificates),
        _PLACEMENT_KEYS,
    ).select(
        *keys,
        *alias_columns(
            entry=entry, particulars=struct(*IDENTITY_COLUMNS), ambiguous=is_ambiguous
        ),
    )
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        materialize(entries), keys
    )
    deduplicated = duplicate_candidates.groupBy(*keys).agg(
        *alias_columns(
            entry=F.min("entry"),
            particulars=F.min("particulars"),
            ambiguous=F.max("ambiguous") | (F.min("entry") != F.max("entry")),
        )
    )
    return unique_rows.unionByName(deduplicated).selectExpr(
        "party_id",
        CERTIFICATE_KEY,
        "seq_nbr AS sequence_number",
        "entry.*",
        "particulars.*",
        "ambiguous",
    )


def conflicts(candidates: DataFrame) -> DataFrame:
    """Return the parties and versions for which a request has conflicting candidate rows."""
    keys = ["request_id", "party_id", CERTIFICATE_KEY, "sequence_number"]
    return candidates.filter("ambiguous").select(*keys)


def exclude_rejected_requests(candidates: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the roster rows of the requests that are not in ``rejected``."""
    return anti_join(candidates, rejected, ["request_id"]).drop("ambiguous")


def _has_multiple_values(*columns: str) -> Column:
    """Return an aggregate that is true if ``columns`` vary within a group, counting null as a value."""
    return F.min(struct(*columns)) != F.max(struct(*columns))


def _with_eligibility_paths(members: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per member and candidate eligibility path (``way``).

    An insured needs a second row only if their version has another certificate as its master.
    """
    direct_path = expr(
        f"CASE WHEN {IS_INSURED} THEN 'primary' WHEN {IS_DEPENDANT} THEN 'dependant' END"
    )
    direct_members = members.withColumn("way", direct_path).dropna(subset="way")
    child_versions = versions.filter(f"master_number <> {CERTIFICATE_KEY}")
    global_candidates = bloom_prefilter(
        members.filter(IS_INSURED), child_versions, VERSION_KEY
    )
    return direct_members.unionByName(
        global_candidates.withColumn("way", lit("global_dependant"))
    )


def _get_member_coverage(
    sources: CardSources, on_version: Column, certificates: DataFrame | None
) -> DataFrame:
    """Aggregate version attributes per eligibility path, setting ``differs`` if they conflict.

    On a global version, an insured's cover starts on the certificate's original date
    (``first_cover``). ``partly_dated`` is true if only some of the versions have that date.
    """
    masters = (
        get_latest_insureds(sources.members, sources.versions)
        .groupBy(col(CERTIFICATE_KEY).alias("hangs_under"))
        .agg(
            *alias_columns(
                master_id=F.min("insrd_id"),
                masters_differ=_has_multiple_values("insrd_id"),
            )
        )
    )
    versions = get_issued_versions(sources.versions, sources.products).selectExpr(
        *VERSION_KEY,
        "group_name",
        f"NOT is_global OR (is_global AND master_number = {CERTIFICATE_KEY}) AS stands_alone",
        f"IF(is_global, nullif(master_number, {CERTIFICATE_KEY}), NULL) AS hangs_under",
        "IF(is_global, detail.orig_dt, NULL) AS orig_dt",
    )
    if certificates is not None:
        versions = semi_join(versions, certificates, [CERTIFICATE_KEY])
    paths_expr = """stack(3,
        'primary',          stands_alone,               group_name, NULL,      false,          orig_dt,
        'dependant',        true,                       group_name, NULL,      false,          NULL,
        'global_dependant', masters_differ IS NOT NULL, NULL,       master_id, masters_differ, orig_dt
    ) AS (way, applies, group_name, master_id, masters_differ, first_cover)"""
    dates_differ = expr("min(first_cover) IS DISTINCT FROM max(first_cover)")
    return (
        skew_join(versions, masters, ["hangs_under"], "left")
        .selectExpr(*VERSION_KEY, paths_expr)
        .filter("applies")
        .withColumn("on_version", on_version)
        .groupBy(*_PLACEMENT_KEYS)
        .agg(
            *alias_columns(
                group_name=F.min("group_name"),
                master_id=F.min("master_id"),
                first_cover=F.min("first_cover"),
                differs=_has_multiple_values("group_name", "master_id")
                | F.max("masters_differ")
                | dates_differ,
                partly_dated=expr("count(first_cover) NOT IN (0, count(*))"),
            )
        )
    )
