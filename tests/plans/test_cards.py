from datetime import datetime

import pytest

from martwright.plans.cards import duckdb_sql, jobs
from martwright.plans.cards.book import PolicyStore
from martwright.plans.cards.printing import CARD_FIELDS, serve
from martwright.plans.cards.requests import validate_requests
from martwright.plans.cards.sources import CardSources
from martwright.sources.catalog import (
    AGENTS,
    CARD_REQUESTS,
    POLICY_MEMBERS,
    POLICY_PRODUCTS,
    POLICY_VERSIONS,
)
from martwright.sources.published import OutputFolder, PublishedTable
from tests.support import (
    assert_matches_sql,
    assert_rows,
    counted_jobs,
    record_opened_folders,
    run_sql,
    measure_shuffle_rows,
    fail_before_commit,
    stored,
    write_tables,
)


@pytest.fixture
def renamed_group_dir(spark, tmp_path):
    """Write a synthetic group certificate with a renamed employer, covering a parent and a child."""
    version = {
        "cert_nbr": "G1   ",
        "prod_cd": "GP",
        "agent_id": 1,
        "detail": {"pay_freq_cd": "M"},
    }
    member = {"cert_nbr": "g1", "seq_nbr": 2, "effect_dt": datetime(2018, 2, 5)}
    parent = {
        "party_id": 1,
        "insrd_id": 42,
        "member_role": "INSURED",
        "person": {"name": "Parent"},
    }
    child = {
        "party_id": 2,
        "insrd_id": 43,
        "member_role": "DEPENDANT",
        "person": {"name": "Child"},
    }
    emails = [
        {
            "type_code": "EMAIL",
            "usage_code": "BIZNIS",
            "is_primary": is_primary,
            "econtact": address,
        }
        for is_primary, address in (
            (True, "main@agency.example"),
            (False, "other@agency.example"),
        )
    ]
    return write_tables(
        tmp_path / "data",
        {
            POLICY_VERSIONS: [
                {**version, "seq_nbr": 1, "group_name": "Old Works"},
                {**version, "seq_nbr": 2, "group_name": "New Works"},
            ],
            POLICY_MEMBERS: [
                member | parent,
                member | child | {"mst_insrd_id": 42, "id_card_ind": 0},
            ],
            POLICY_PRODUCTS: [{"prod_cd": "GP", "prod_type": "GROUP"}],
            AGENTS: [{"agent_id": 1, "econtacts": emails}],
        },
    )


def test_renamed_group_is_rejected_as_key_conflict(
    spark, renamed_group_dir, output_dir
):
    assert_rows(
        jobs.id_cards(spark, renamed_group_dir, output_dir, certificate="G1"), []
    )
    assert_rows(
        stored(spark, output_dir, "rejected_requests"),
        [(1, "G1", None, "key_conflict")],
    )


def test_match_sequence_returns_cards_for_renamed_group(
    spark, renamed_group_dir, output_dir
):
    cards_df = jobs.id_cards(
        spark,
        renamed_group_dir,
        output_dir,
        certificate="g1 ",
        party_ids="1, 2",
        match_sequence=True,
    )
    assert len(CARD_FIELDS) == 51
    parent, child = sorted(cards_df.collect(), key=lambda card: card.insured_party_id)
    assert (parent.insured_type, parent.can_send_id_card) == ("I", True)
    assert (child.insured_type, child.can_send_id_card) == ("D", False)
    assert parent.member_id == child.member_id == "00000000042"
    assert parent.insured_group_name == "New Works"
    assert child.primary_insured_name == "Parent"
    assert child.network_effective_date == "05-FEB-2018"
    assert child.primary_insured_certificate_effective_date == "05-02-2018"
    assert child.agent_email == "other@agency.example"


def test_party_ids_require_certificate(spark, renamed_group_dir):
    with pytest.raises(ValueError, match="certificate"):
        jobs.id_cards(spark, renamed_group_dir, party_ids="1")


def test_prefiltering_sources_for_selective_requests_preserves_results(
    spark, scrambled_dir, monkeypatch
):
    monkeypatch.setattr("martwright.plans.cards.sources.SELECTIVE_RATIO", 2)
    requests_df = validate_requests(
        CARD_REQUESTS.read(spark, scrambled_dir).filter("request_id < 60")
    )
    sources = CardSources.read(spark, scrambled_dir)
    assert sources.far_exceed(requests_df)
    assert sources.narrowed(requests_df).versions.count() < sources.versions.count()

    result = serve(sources, requests_df)
    cards_sql = f"FROM ({duckdb_sql.ID_CARDS}) WHERE request_id < 60"
    rejects_sql = f"""SELECT request_id, outcome AS reason FROM ({duckdb_sql.CARD_REQUEST_OUTCOMES})
                  WHERE request_id < 60 AND outcome NOT IN ('served', 'no_cards')"""
    assert assert_matches_sql(result.cards, scrambled_dir, cards_sql)
    assert assert_matches_sql(
        result.rejects.select("request_id", "reason"), scrambled_dir, rejects_sql
    )


def test_every_party_list_is_split_or_rejected(spark, scrambled_dir, output_dir):
    split_ids_df = (
        jobs.split_party_lists(spark, scrambled_dir, output_dir)
        .select("request_id")
        .distinct()
    )
    processed_ids_df = split_ids_df.union(
        stored(spark, output_dir, "rejected_lists").select("request_id")
    )
    expected_sql = (
        "SELECT DISTINCT request_id FROM card_requests WHERE party_id_list IS NOT NULL"
    )
    assert assert_matches_sql(processed_ids_df, scrambled_dir, expected_sql)


def test_certificate_terms_excludes_rejects_and_filters_by_certificate(
    spark, scrambled_dir, output_dir
):
    all_terms = jobs.certificate_terms(spark, scrambled_dir, output_dir).collect()
    rejected = {
        row[0] for row in stored(spark, output_dir, "rejected_certificates").collect()
    }
    assert rejected and rejected.isdisjoint(row.certificate_number for row in all_terms)

    cert_nbr = min(row.certificate_number for row in all_terms)
    filtered_df = jobs.certificate_terms(
        spark, scrambled_dir, output_dir, certificate=f"{cert_nbr.lower()} "
    )
    assert_rows(
        filtered_df, [row for row in all_terms if row.certificate_number == cert_nbr]
    )


def test_single_certificate_lookup_prunes_store_partitions(
    spark, sample_dir, output_dir, monkeypatch
):
    jobs.policy_book_publish(spark, sample_dir, output_dir)
    certificates_sql = f"SELECT certificate_number FROM ({duckdb_sql.ID_CARDS}) WHERE insured_type = 'I'"
    (cert_nbr,) = run_sql(
        sample_dir, f"{certificates_sql} GROUP BY 1 ORDER BY count(*), 1"
    ).fetchone()
    expected_cards, expected_terms = (
        job(spark, sample_dir, certificate=cert_nbr).collect()
        for job in (jobs.id_cards, jobs.certificate_terms)
    )

    opened_dirs = record_opened_folders(monkeypatch)
    job_kwargs = {"certificate": cert_nbr.lower(), "book_dir": output_dir}
    with counted_jobs(spark) as spark_jobs:
        cards_df = jobs.id_cards(spark, "no extracts needed", **job_kwargs)
    assert expected_cards and len(spark_jobs) <= 16
    assert_rows(cards_df, expected_cards)
    assert_rows(
        jobs.certificate_terms(spark, "no extracts needed", **job_kwargs),
        expected_terms,
    )
    assert [
        len(opened_dirs[name])
        for name in ("policy_versions", "policy_members", "party_cards")
    ] == [1] * 3


def test_policy_store_cards_and_rejects_match_sql(
    spark, scrambled_dir, output_dir, monkeypatch
):
    store = PolicyStore.publish(scrambled_dir, OutputFolder(spark, output_dir))
    requests_df = validate_requests(CARD_REQUESTS.read(spark, scrambled_dir))
    predicate = "request_id % 4 = 0"
    subset_cards_df = store.serve(
        requests_df.filter(predicate), match_sequence=True
    ).cards
    assert assert_matches_sql(
        subset_cards_df,
        scrambled_dir,
        f"FROM ({duckdb_sql.ID_CARDS_BY_OWN_VERSION}) WHERE {predicate}",
    )

    monkeypatch.setattr("martwright.sources.keyed._LISTED_KEYS", 1)
    result = store.serve(requests_df)
    rejects_sql = f"""SELECT request_id, outcome AS reason FROM ({duckdb_sql.CARD_REQUEST_OUTCOMES})
                  WHERE outcome NOT IN ('served', 'no_cards')"""
    assert assert_matches_sql(result.cards, scrambled_dir, duckdb_sql.ID_CARDS)
    assert assert_matches_sql(
        result.rejects.select("request_id", "reason"), scrambled_dir, rejects_sql
    )


def test_full_card_rows_are_shuffled_only_when_requested(
    spark, tmp_path, output_dir, settings, monkeypatch
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("martwright.sources.scratch._TINY_BYTES", 0)
    version = {"cert_nbr": "G1", "seq_nbr": 1}
    insured = version | {"member_role": "INSURED", "person": {"name": "N"}}
    tables = {
        POLICY_PRODUCTS: [{"prod_cd": "GR", "prod_type": "GROUP"}],
        POLICY_VERSIONS: [version | {"prod_cd": "GR", "detail": {"pay_freq_cd": "M"}}],
        POLICY_MEMBERS: [insured | {"party_id": n, "insrd_id": n} for n in range(30)],
        CARD_REQUESTS: [{"request_id": 1, "cert_nbr": "G1", "party_id_list": "3,4"}],
        AGENTS: [],
    }
    data_dir = write_tables(tmp_path / "data", tables)
    write_shuffle_counts = []
    original_write = PublishedTable._write

    def write_spy(table, df, *args):
        if table.path.endswith("/party_cards"):
            write_shuffle_counts.extend(measure_shuffle_rows(df, "insured_name"))
        return original_write(table, df, *args)

    monkeypatch.setattr(PublishedTable, "_write", write_spy)
    store = PolicyStore.publish(data_dir, OutputFolder(spark, output_dir))
    cards_df = store.serve(validate_requests(CARD_REQUESTS.read(spark, data_dir))).cards
    assert write_shuffle_counts == [
        len(tables[POLICY_MEMBERS]) + len(tables[POLICY_VERSIONS])
    ]
    assert measure_shuffle_rows(cards_df, "insured_name", "agent_name") == [2]
    assert_rows(cards_df.select("request_id", "insured_party_id"), [(1, 3), (1, 4)])


def test_failed_publish_leaves_previous_store_intact(
    spark, renamed_group_dir, output_dir, monkeypatch
):
    summary_df = jobs.policy_book_publish(spark, renamed_group_dir, output_dir)
    assert_rows(summary_df, [("G1", 2, 2, 0, 1, 1, 2, 2)])
    write_tables(
        renamed_group_dir,
        {POLICY_MEMBERS: [{"cert_nbr": "new ", "seq_nbr": 1, "party_id": 5}]},
    )
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, "agents")
        jobs.policy_book_publish(spark, renamed_group_dir, output_dir)
    assert (
        PolicyStore.open(OutputFolder(spark, output_dir)).whole().members.count() == 2
    )
    summary_df = jobs.policy_book_publish(spark, renamed_group_dir, output_dir)
    assert_rows(
        summary_df, [("G1", 2, 2, 0, 1, 1, 2, 2), ("NEW", 0, None, 0, 0, 0, 1, 0)]
    )


def test_roster_includes_master_child_and_group_members_and_reports_conflicts(
    spark, tmp_path, output_dir
):
    orig_dt = datetime(2010, 1, 1)
    effect_dt = datetime(2018, 1, 1)

    def make_version(cert_nbr, seq_nbr, product_code, master_cert_nbr):
        detail = {"mst_cert_nbr": master_cert_nbr, "orig_dt": orig_dt}
        return {
            "cert_nbr": cert_nbr,
            "seq_nbr": seq_nbr,
            "prod_cd": product_code,
            "group_name": "Works",
            "detail": detail,
        }

    def make_member(party, cert_nbr, seq_nbr, role="INSURED", **overrides):
        defaults = {
            "party_id": party,
            "insrd_id": party * 10,
            "person": {"name": "N"},
            "effect_dt": effect_dt,
        }
        return (
            {"cert_nbr": cert_nbr, "seq_nbr": seq_nbr, "member_role": role}
            | defaults
            | overrides
        )

    party_lists = {"head": None, "child": None, "group": "4,5", "twice": None}
    tables = {
        POLICY_PRODUCTS: [
            {"prod_cd": "GL", "prod_type": "GLOBAL"},
            {"prod_cd": "GR", "prod_type": "GROUP"},
        ],
        POLICY_VERSIONS: [
            *(make_version("HEAD", seq_nbr, "GL", "head") for seq_nbr in (1, 2)),
            make_version("CHILD", 1, "GL", "HEAD"),
            *(make_version(cert_nbr, 1, "GR", None) for cert_nbr in ("GROUP", "TWICE")),
        ],
        POLICY_MEMBERS: [
            make_member(1, "HEAD", 1),
            make_member(2, "HEAD", 2),
            make_member(3, "CHILD", 1),
            make_member(4, "GROUP", 1),
            *(
                make_member(party, "GROUP", 1, "DEPENDANT", mst_insrd_id=40)
                for party in (5, 6)
            ),
            *(
                make_member(7, "TWICE", 1, effect_dt=start_date)
                for start_date in (orig_dt, effect_dt)
            ),
        ],
        CARD_REQUESTS: [
            {
                "request_id": n,
                "cert_nbr": cert_nbr,
                "party_id_list": party_lists[cert_nbr],
            }
            for n, cert_nbr in enumerate(party_lists)
        ],
        AGENTS: [],
    }
    roster_df = jobs.insured_roster(
        spark, write_tables(tmp_path / "data", tables), output_dir
    )
    assert_rows(
        roster_df.select(
            "request_id",
            "party_id",
            "insured_type",
            "group_name",
            "master_insured_id",
            "effective_date",
        ),
        [
            (0, 1, "I", "Works", None, orig_dt),
            (0, 2, "I", "Works", None, orig_dt),
            (1, 3, "D", None, 20, orig_dt),
            (2, 4, "I", "Works", None, effect_dt),
            (2, 5, "D", "Works", 40, effect_dt),
        ],
    )
    assert_rows(stored(spark, output_dir, "roster_conflicts"), [(3, 7, "TWICE", 1)])


def test_cover_lookups_allow_expired_area_but_not_expired_description_or_plan(
    spark, tmp_path
):
    change_date = datetime(2015, 1, 1)
    properties = [
        {
            "val_id": 1,
            "prop_id": 2,
            "prop_value": "Old",
            "prop_desc": "Old area",
            "effect_dt": datetime(2010, 1, 1),
            "expire_dt": change_date,
        },
        {
            "val_id": 2,
            "prop_id": 2,
            "prop_value": "New",
            "prop_desc": "New area",
            "effect_dt": change_date,
        },
        {"val_id": 3, "prop_id": 66, "prop_value": "Other", "app_type": "R"},
        {
            "val_id": 4,
            "prop_id": 66,
            "prop_value": "Early",
            "app_type": "n ",
            "expire_dt": change_date,
        },
        {"val_id": 5, "prop_id": 66, "prop_value": "Always", "app_type": "N"},
    ]
    sold_dates = [datetime(2009, 1, 1), datetime(2012, 1, 1), change_date, None]
    tables = {
        POLICY_PRODUCTS: [{"prod_cd": "P", "properties": properties}],
        POLICY_VERSIONS: [
            {
                "cert_nbr": "C",
                "seq_nbr": n,
                "prod_cd": "P",
                "app_type": "N",
                "sold_dt": sold_date,
            }
            for n, sold_date in enumerate(sold_dates)
        ],
    }
    assert_rows(
        jobs.card_cover_lookups(spark, write_tables(tmp_path, tables)),
        [
            ("C", 0, "Early", "New", None),
            ("C", 1, "Early", "Old", "Old area"),
            ("C", 2, "Always", "Old", "New area"),
            ("C", 3, "Always", "New", None),
        ],
    )
