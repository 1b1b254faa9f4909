from datetime import date, datetime

from martwright.plans.policies import jobs
from martwright.sources.catalog import POLICY_MEMBERS, POLICY_VERSIONS
from tests.support import assert_matches_sql, assert_rows, stored, write_tables


def test_union_of_staged_and_rejected_rows_equals_input(
    spark, scrambled_dir, output_dir
):
    jobs.stage_typed_members(spark, scrambled_dir, output_dir)
    rejected_df = stored(spark, output_dir, "rejected_members").drop("failed_columns")
    combined_df = rejected_df.unionByName(stored(spark, output_dir, "staged_members"))
    flattened_sql = "SELECT * EXCLUDE (person), unnest(person) FROM policy_members"
    assert assert_matches_sql(combined_df, scrambled_dir, flattened_sql)


def test_coverage_period_is_start_inclusive_and_end_exclusive(spark, tmp_path):
    version = {"cert_nbr": "C1", "seq_nbr": 1, "prod_cd": "p1 "}
    coverage = {"effect_dt": datetime(2020, 2, 1), "expire_dt": datetime(2020, 4, 1)}
    members = [{**version, **coverage, "insrd_id": 1}, {**version, "insrd_id": 2}]
    data_dir = write_tables(
        tmp_path, {POLICY_VERSIONS: [version], POLICY_MEMBERS: members * 2}
    )
    assert_rows(
        jobs.members_in_force(spark, data_dir, "2020-01-01", "2020-04-01"),
        [
            (date(2020, month, 1), "P1", member_count, 1)
            for month, member_count in enumerate([1, 2, 2, 1], 1)
        ],
    )


def test_reissue_list_includes_only_members_retained_across_policy_change(
    spark, tmp_path
):
    currencies = {1: "EUR", 2: "eur ", 4: "USD"}
    parties = {1: [1, 2], 2: [1, 2], 4: [1, 3]}
    tables = {
        POLICY_VERSIONS: [
            {"cert_nbr": "C", "seq_nbr": n, "curr_cd": code}
            for n, code in currencies.items()
        ],
        POLICY_MEMBERS: [
            {"cert_nbr": "c", "seq_nbr": n, "party_id": p}
            for n in parties
            for p in parties[n]
        ],
    }
    assert_rows(
        jobs.card_reissue_list(spark, write_tables(tmp_path, tables)),
        [("C", 4, 1, "curr_cd")],
    )
