import pytest

from martwright.plans.claims import duckdb_sql, jobs
from martwright.plans.claims.recovery import RecoveryRules
from martwright.sources.catalog import CASE_STORE, CLAIMS
from tests.support import (
    assert_matches_sql,
    assert_rows,
    fail_before_commit,
    stored,
    write_tables,
)


@pytest.fixture
def claims_dir(spark, tmp_path):
    """Write three synthetic claims and another client's appeal case matching the last claim."""
    claims = [
        {"claim_id": 1, "form_id": "f1", "claim_source_id": 26},
        {"claim_id": 2, "form_id": "F1 ", "claim_source_id": 3, "reg_num": "old"},
        {"claim_id": 3, "form_id": "F2", "claim_source_id": 3},
    ]
    case_rows = [
        ("case", "APPEAL", "f2"),
        ("case_prop", "PAYER", "acme"),
        ("case_prop", "FILE_NUMBER", "n-2 "),
        ("relation", "INSURED", None),
    ]
    case_store = [dict(zip(CASE_STORE.schema.names, (7, *row))) for row in case_rows]
    return write_tables(tmp_path / "data", {CLAIMS: claims, CASE_STORE: case_store})


def numbers(spark, output_dir):
    return stored(spark, output_dir, "claims").select("claim_id", "reg_num")


def test_recovery_applies_custom_rules(spark, claims_dir):
    rules = RecoveryRules(3, "appeal", "ACME", ("PAYER",), "PAYER", "FILE_NUMBER")
    assert_rows(
        jobs.claims_missing(spark, claims_dir, source_id=3), [(3, "F2", ",'F2'")]
    )
    assert_rows(
        jobs.claims_recover(spark, claims_dir, rules), [("F2", "N-2", ",('F2','N-2')")]
    )
    assert_rows(jobs.claims_recover(spark, claims_dir), [])


def test_patches_are_cumulative_and_rejected_patch_leaves_claims_unchanged(
    spark, claims_dir, output_dir
):
    def apply_patch(pairs, expected_rows):
        return tuple(
            jobs.claims_patch(
                spark, claims_dir, pairs, expected_rows, output_dir
            ).first()
        )

    assert apply_patch([("f2", "B")], 1) == (1, 1, True)
    assert apply_patch([("F1", "A")], 1) == (1, 2, False)
    assert_rows(numbers(spark, output_dir), [(1, None), (2, "old"), (3, "B")])
    assert apply_patch([("F1", "A"), ("f1", "A"), ("F2", "X"), ("F2", "Y")], 2) == (
        2,
        2,
        True,
    )
    assert_rows(numbers(spark, output_dir), [(1, "A"), (2, "A"), (3, "B")])
    assert_rows(
        stored(spark, output_dir, "patch_conflicts"), [("F2", "X"), ("F2", "Y")]
    )
    log_df = stored(spark, output_dir, "patch_log").dropna().orderBy("logged_at")
    assert [row.committed for row in log_df.collect()] == [True, False, True]


@pytest.mark.parametrize("pair", [("F2", None), (None, "B"), ("F2", "B" * 51)])
def test_patch_rejects_null_or_overlong_values(spark, claims_dir, output_dir, pair):
    with pytest.raises(ValueError, match="null or overlong"):
        jobs.claims_patch(spark, claims_dir, [pair], 1, output_dir)


def test_rerun_completes_failed_backfill(spark, scrambled_dir, output_dir, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, "claims")
        jobs.claims_backfill(spark, scrambled_dir, output_dir)
    unchanged_df = jobs.claims_backfill(
        spark, scrambled_dir, output_dir, expected_rows=0
    )
    assert_matches_sql(
        unchanged_df,
        scrambled_dir,
        "SELECT *, false AS updated FROM claim_authorizations",
    )
    backfilled_df = jobs.claims_backfill(spark, scrambled_dir, output_dir)
    assert_matches_sql(backfilled_df, scrambled_dir, duckdb_sql.BACKFILLED_CLAIMS)


def case(source_id, form_id, *reg_nums, client="KSTL", without=None):
    """Build the rows of a synthetic appointment case, omitting any whose type is ``without``."""
    properties = [
        ("CLIENT_CODE", client),
        ("PRODUCT", "p"),
        ("APPT_TYPE", "t"),
        ("APPT_DATE", None),
    ]
    rows = [("case", "APPOINTMENT", form_id), ("relation", "INSURED", None)]
    rows += [
        ("case_prop", *prop)
        for prop in (*properties, *(("REG_NUMBER", reg_num) for reg_num in reg_nums))
    ]
    return [
        dict(zip(CASE_STORE.schema.names, (source_id, *row)))
        for row in rows
        if row[1] != without
    ]


def make_claim(claim_id, form_id, reg_num=None):
    return {
        "claim_id": claim_id,
        "form_id": form_id,
        "claim_source_id": 26,
        "reg_num": reg_num,
    }


def test_incremental_backfill_adds_new_claims_and_preserves_earlier_patches(
    spark, tmp_path, output_dir
):
    first_dir = write_tables(
        tmp_path / "first",
        {CLAIMS: [make_claim(1, "a")], CASE_STORE: case(1, "A", "n1")},
    )
    jobs.claims_backfill(spark, first_dir, output_dir)
    claims = [make_claim(1, "a"), make_claim(2, "b"), make_claim(3, "c", "given")]
    second_dir = write_tables(
        tmp_path / "second", {CLAIMS: claims, CASE_STORE: case(2, "B", "n2")}
    )
    result_df = jobs.claims_backfill(spark, second_dir, output_dir, expected_rows=1)
    expected = [(1, "N1"), (2, "N2"), (3, "given")]
    assert_rows(result_df.select("claim_id", "reg_num"), expected)
    assert_rows(numbers(spark, output_dir), expected)


def test_repair_outcome_reports_filter_that_drops_last_candidate_case(spark, tmp_path):
    cases = {
        "no_case": [],
        "wrong_type": [
            {
                "source_id": 1,
                "record_kind": "case",
                "type_id": "APPEAL",
                "pak_value": "wrong_type",
            }
        ],
        "missing_attribute": case(2, "missing_attribute", "n", without="PRODUCT"),
        "other_client": case(3, "other_client", "n", client="ACME")
        + case(4, "OTHER_CLIENT"),
        "no_insured": case(5, "no_insured", "n", without="INSURED"),
        "blank_number": case(6, "blank_number", None, " " * 20 + "n"),
        "recovered": case(7, "recovered ", "n", "N "),
        "conflict": case(8, "conflict", "n") + case(9, "conflict", "m"),
    }
    tables = {
        CLAIMS: [make_claim(*args) for args in enumerate(cases)],
        CASE_STORE: sum(cases.values(), []),
    }
    counts = {"recovered": 1, "conflict": 2}
    assert_rows(
        jobs.claims_repair_outcomes(spark, write_tables(tmp_path, tables)),
        [
            (claim_id, outcome, outcome, counts.get(outcome, 0))
            for claim_id, outcome in enumerate(cases)
        ],
    )


def test_check_case_store_counts_orphaned_rows(spark, tmp_path):
    rows = [
        (1, "case", None),
        (1, "relation", 5),
        (1, "relation", 6),
        (5, "entity", None),
    ]
    rows += [
        (2, "case_prop", None),
        (2, "case_prop", None),
        (2, "relation", 6),
        (1, "entity_prop", None),
    ]
    case_store = [
        dict(zip(("source_id", "record_kind", "entity_id"), row)) for row in rows
    ]
    assert_rows(
        jobs.check_case_store(spark, write_tables(tmp_path, {CASE_STORE: case_store})),
        [("case", 2, 2, 1), ("entity", 6, 0, 2), ("entity", 1, 1, 0)],
    )
