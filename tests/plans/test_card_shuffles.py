"""Tests for card job shuffles when tables are too large for a single task or a broadcast join."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from martwright.plans.cards import duckdb_sql, jobs
from martwright.plans.cards.printing import party_cards
from martwright.plans.cards.sources import CardSources
from martwright.sources.catalog import (
    AGENTS,
    CARD_REQUESTS,
    POLICY_MEMBERS,
    POLICY_PRODUCTS,
    POLICY_VERSIONS,
)
from martwright.streaming.jobs import stream_id_cards
from tests.support import (
    assert_matches_sql,
    assert_rows,
    record_shuffles,
    get_shuffle_row_counts,
    write_tables,
)

CERTIFICATES = range(30)


@pytest.fixture(autouse=True)
def as_if_large(settings, monkeypatch):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("martwright.sources.scratch._TINY_BYTES", 0)


def version(number, **overrides):
    defaults = {
        "prod_cd": "GR",
        "agent_id": 1,
        "effect_dt": datetime(2018, 2, 5),
        "detail": {},
    }
    return {"cert_nbr": f"G{number}", "seq_nbr": 1} | defaults | overrides


def insured(number, passport="P", **overrides):
    """Build a synthetic insured member row, deriving its IDs and certificate from ``number``."""
    membership = {"cert_nbr": f"G{number}", "seq_nbr": 1, "member_role": "INSURED"}
    person = {
        "party_id": number,
        "insrd_id": number,
        "person": {"name": "N", "ssn_passport": passport},
    }
    return membership | person | {"effect_dt": datetime(2018, 3, 6)} | overrides


def make_dependant(party, primary, **overrides):
    """Build a synthetic member row for a dependant of ``primary`` on the same certificate."""
    dependant_fields = {
        "party_id": party,
        "insrd_id": party,
        "member_role": "DEPENDANT",
        "mst_insrd_id": primary,
    }
    return insured(primary) | dependant_fields | overrides


def make_single_insured_tables(requested=CERTIFICATES):
    area = {"prop_id": 2, "prop_value": "World", "prop_desc": "Anywhere"}
    return {
        POLICY_PRODUCTS: [
            {"prod_cd": "GR", "prod_type": "GROUP", "properties": [area]}
        ],
        POLICY_VERSIONS: [version(number) for number in CERTIFICATES],
        POLICY_MEMBERS: [insured(number) for number in CERTIFICATES],
        CARD_REQUESTS: [
            {"request_id": number, "cert_nbr": f"G{number}"} for number in requested
        ],
        AGENTS: [{"agent_id": 1, "agent_name": "Agent"}],
    }


def test_deduplication_shuffles_only_duplicate_rows(spark, tmp_path, monkeypatch):
    tables = make_single_insured_tables(requested=range(4))
    tables[POLICY_VERSIONS] += [version(0, cert_nbr="g0 ")]
    tables[POLICY_MEMBERS] += [
        insured(0),
        insured(1, passport=None),
        insured(2, passport="Q", cert_nbr="ELSEWHERE"),
        insured(3, person=None),
        insured(3, insrd_id=None),
    ]
    shuffles = record_shuffles(monkeypatch)
    cards_df = stream_id_cards(spark, write_tables(tmp_path, tables))
    assert_rows(
        cards_df.select("request_id", "insured_ssn_passport"),
        [(0, "P"), (1, "P"), (1, None), (2, "P"), (2, "Q"), (3, "P")],
    )
    # Spark names the partial aggregation buffer of collect_set "buf".
    assert get_shuffle_row_counts(shuffles, "seq_nbr", "buf") == [1]
    assert max(get_shuffle_row_counts(shuffles, "date_of_birth")) == 2


def test_policy_book_publish_looks_up_by_key_and_formats_after_shuffle(
    spark, tmp_path, monkeypatch
):
    tables = make_single_insured_tables()
    tables[POLICY_MEMBERS] += [
        make_dependant(party, primary=0) for party in (100, 101, 102)
    ]
    shuffles = record_shuffles(monkeypatch)
    jobs.policy_book_publish(spark, write_tables(tmp_path, tables))
    [write_shuffle_rows] = get_shuffle_row_counts(shuffles, "document_filename")
    assert get_shuffle_row_counts(shuffles, "insured_name") == [write_shuffle_rows]
    assert sum(get_shuffle_row_counts(shuffles, "date_of_birth")) == 3
    for formatted_field in (
        "member_id:string",
        "insured_certificate_effective_date:string",
    ):
        assert not any(formatted_field in schema for schema, _ in shuffles)


def test_party_cards_use_agent_from_policy_terms_or_blank(spark, tmp_path):
    tables = make_single_insured_tables()
    addresses = [{"usage_code": "MKTG", "city": city} for city in ("A", "B")]
    tables[AGENTS] += [
        {"agent_id": 2, "agent_name": "Twice", "addresses": addresses},
        {"agent_id": None},
    ]
    tables[POLICY_VERSIONS] = [
        version(0, agent_id=None),
        version(1, agent_id=9),
        *(version(2, agent_id=agent_id) for agent_id in (1, 1, 2, None)),
        *(version(3, sold_dt=datetime(year, 1, 1)) for year in (2017, 2018)),
        version(4, detail=None),
    ]
    cards_df, _ = party_cards(
        CardSources.read(spark, write_tables(tmp_path, tables)), lit(0)
    )
    blank, default = ("", None), ("Agent", None)
    expected = {
        0: [blank],
        1: [blank],
        2: [default, ("Twice", "A"), ("Twice", "B"), blank],
        3: [default, default],
    }
    assert_rows(
        cards_df.select("insured_party_id", "agent_name", "agent_address_city"),
        [(party, *agent) for party, agents in expected.items() for agent in agents],
    )


def test_primary_lookup_handles_duplicate_cross_certificate_incomplete_and_missing_rows(
    spark, tmp_path
):
    tables = make_single_insured_tables()
    tables[POLICY_MEMBERS] = [
        *(insured(0, ext_id=external_id) for external_id in ("X", "X", "Y")),
        insured(1),
        *(
            insured(2, cert_nbr="G0", person=None, ext_id=external_id)
            for external_id in "UV"
        ),
        *(
            make_dependant(100 + n, primary, cert_nbr="G0")
            for n, primary in enumerate([0, 1, 2, 3, None])
        ),
        make_dependant(105, primary=0, seq_nbr=None),
    ]
    tables[CARD_REQUESTS] = [
        {"request_id": 1, "cert_nbr": "G0", "party_id_list": "100,101,102,103,104,105"}
    ]
    columns = [
        f"primary_insured_{field}"
        for field in ("id", "name", "certificate_effective_date")
    ]
    assert_rows(
        jobs.card_member_fields(spark, write_tables(tmp_path, tables)).select(
            "insured_party_id", *columns
        ),
        [
            (100, "X", "N", "06-03-2018"),
            (100, "Y", "N", "06-03-2018"),
            (101, "1", "N", None),
            (102, "2", None, None),
            (103, "3", None, None),
            (104, "104", None, None),
        ],
    )


def test_unrequested_members_and_versions_are_not_shuffled(
    spark, tmp_path, monkeypatch
):
    tables = make_single_insured_tables(requested=[0, 1, 1, 2])
    tables[POLICY_PRODUCTS] += [{"prod_cd": "GL", "prod_type": "GLOBAL"}]
    tables[POLICY_VERSIONS][2] = version(
        2, prod_cd="GL", detail={"mst_cert_nbr": "g29 "}
    )
    tables[POLICY_MEMBERS] += [
        make_dependant(100, primary=0),
        insured(0, party_id=None),
    ]
    tables[POLICY_MEMBERS] += [insured(1, member_role=None)]
    tables[CARD_REQUESTS] += [
        {"request_id": 8, "cert_nbr": None},
        {"request_id": 9, "cert_nbr": "UNKNOWN"},
    ]
    shuffles = record_shuffles(monkeypatch)
    cards_df = jobs.id_cards(spark, write_tables(tmp_path, tables))
    assert_rows(
        cards_df.select(
            "request_id", "insured_type", "primary_insured_id", "primary_insured_name"
        ),
        [(0, "I", "0", None), (1, "I", "1", None), (2, "D", "29", "N")],
    )
    assert set(get_shuffle_row_counts(shuffles, "document_filename")) == {3}
    # Three insured members, plus an extra row for the one that has a master certificate.
    assert get_shuffle_row_counts(shuffles, "ext_id") == [4]


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.id_cards, duckdb_sql.ID_CARDS),
        (jobs.id_cards_by_own_version, duckdb_sql.ID_CARDS_BY_OWN_VERSION),
        (stream_id_cards, duckdb_sql.ID_CARDS),
    ],
    ids=["cards", "by own version", "stream"],
)
def test_cards_match_sql_with_nulls_duplicates_and_spelling_variants(
    spark, scrambled_dir, job, statement
):
    assert assert_matches_sql(job(spark, scrambled_dir), scrambled_dir, statement)
