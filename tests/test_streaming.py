"""Check that streaming jobs match the batch result regardless of micro-batch boundaries or restarts."""

import shutil

import pytest
from pyspark.errors import StreamingQueryException

from martwright.sources.catalog import CARD_REQUESTS, CLAIMS, DDL_EVENTS, SALES
from martwright.sources.published import OutputFolder, PublishedTable
from martwright.streaming import duckdb_sql, jobs, runner
from tests.events import group_events, parse_log_and_rejects
from tests.support import (
    ALL_TABLES,
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    read_rows,
    fail_before_commit,
    stored,
    write_tables,
)


@pytest.fixture
def run_with_stops(spark, scrambled_dir, tmp_path, output_dir, monkeypatch):
    """Stream a job's source table as two files, injecting two failures into the second micro-batch.

    The first failure occurs before ``last_table`` is committed. The second occurs after all tables
    are committed but before Spark checkpoints the batch, so the final run replays it.
    """

    def run_failing_stream(name, stream_df, process_batch, output, trigger_options):
        def process_then_fail(batch_df, progress):
            process_batch(batch_df, progress)
            raise OSError("stopped for the test")

        runner.run_stream(name, stream_df, process_then_fail, output, trigger_options)

    def run(job, source_table, last_table):
        rows_by_table = {table: read_rows(scrambled_dir, table) for table in ALL_TABLES}
        rows = rows_by_table[source_table]
        data_dir = write_tables(
            tmp_path / "data", {**rows_by_table, source_table: rows[::2]}
        )
        first_run_df = job(spark, data_dir, output_dir)
        write_tables(data_dir, {source_table: rows[1::2]})
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            fail_before_commit(patch, last_table)
            job(spark, data_dir, output_dir)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(jobs, "run_stream", run_failing_stream)
            job(spark, data_dir, output_dir)
        return first_run_df, job(spark, data_dir, output_dir)

    return run


@pytest.mark.parametrize(
    ("job", "streamed", "last_table", "statement"),
    [
        (
            jobs.stream_sales_totals,
            SALES,
            "current_totals",
            duckdb_sql.STREAMED_SALES_TOTALS,
        ),
        (
            jobs.stream_model_series,
            SALES,
            "model_series",
            duckdb_sql.STREAMED_MODEL_SERIES,
        ),
        (
            jobs.stream_claims_repair,
            CLAIMS,
            "arrived_claims",
            duckdb_sql.STREAMED_CLAIMS,
        ),
        (
            jobs.stream_id_cards,
            CARD_REQUESTS,
            "unserved_requests",
            duckdb_sql.STREAMED_ID_CARDS,
        ),
    ],
    ids=["totals", "series", "claims", "cards"],
)
def test_output_is_exactly_once_across_restarts(
    run_with_stops, scrambled_dir, job, streamed, last_table, statement
):
    _, final_df = run_with_stops(job, streamed, last_table)
    assert assert_matches_sql(final_df, scrambled_dir, statement)


def test_audit_log_ids_increase_across_batches(
    spark, run_with_stops, scrambled_dir, output_dir
):
    first_run_df, final_df = run_with_stops(
        jobs.stream_audit_log, DDL_EVENTS, "audit_rejects"
    )
    log, rejects = parse_log_and_rejects(scrambled_dir)
    assert_rows(final_df.drop("database_log_id"), log)
    assert_rows(stored(spark, output_dir, "audit_rejects"), rejects)
    sorted_rows = sorted(final_df.collect())
    assert [row.database_log_id for row in sorted_rows] == list(range(1, len(log) + 1))
    assert_rows(first_run_df, sorted_rows[: first_run_df.count()])


def expected_daily_activity(data_dir):
    log, _ = parse_log_and_rejects(data_dir)
    daily_events = group_events(
        log, lambda time, user, event, *_: (time.date(), user, event)
    )
    return [
        (*key, len(events), events[0][0], events[-1][0])
        for key, events in daily_events.items()
    ]


def test_activity_counts_each_event_once(run_with_stops, scrambled_dir):
    _, final_df = run_with_stops(
        jobs.stream_audit_activity, DDL_EVENTS, "counted_events"
    )
    assert_rows(final_df, expected_daily_activity(scrambled_dir))


def test_files_per_batch_splits_run_into_micro_batches(
    spark, sample_dir, tmp_path, output_dir
):
    rows = read_rows(sample_dir, DDL_EVENTS)
    for file_rows in (rows[400:], [], rows[:500]):
        data_dir = write_tables(tmp_path / "data", {DDL_EVENTS: file_rows})
    activity_df = jobs.stream_audit_activity(
        spark, data_dir, output_dir, runner.TriggerOptions(files_per_batch=1)
    )
    assert_rows(activity_df, expected_daily_activity(sample_dir))
    assert len(list(tmp_path.glob("output/counted_events/_versions/*.json"))) == 3


def test_is_new_batch_detects_replays_and_checkpoint_mismatches(spark, output_dir):
    table = PublishedTable(spark, output_dir).replace(
        spark.range(1), stream_id="a", batch_id=3
    )
    assert [
        runner.is_new_batch(table, {"stream_id": "a", "batch_id": n}) for n in (3, 4)
    ] == [False, True]
    for stream_id, batch_id in (("a", 0), ("b", 3), ("b", 4)):
        with pytest.raises(RuntimeError, match="checkpoint"):
            runner.is_new_batch(table, {"stream_id": stream_id, "batch_id": batch_id})


@pytest.mark.parametrize(
    ("job", "streamed"),
    [
        (jobs.stream_model_series, SALES),
        (jobs.stream_claims_repair, CLAIMS),
        (jobs.stream_id_cards, CARD_REQUESTS),
        (jobs.stream_audit_activity, DDL_EVENTS),
    ],
    ids=["series", "claims", "cards", "activity"],
)
def test_stream_fails_when_tables_are_restored_without_checkpoint(
    spark, scrambled_dir, tmp_path, output_dir, job, streamed
):
    first_row, second_row = read_rows(scrambled_dir, streamed)[:2]
    data_dir = write_tables(
        tmp_path / "data", dict.fromkeys(ALL_TABLES, []) | {streamed: [first_row]}
    )
    job(spark, data_dir, output_dir)
    write_tables(data_dir, {streamed: [second_row]})
    restored_dir = shutil.copytree(
        output_dir, tmp_path / "restored", ignore=shutil.ignore_patterns("checkpoints")
    )
    with pytest.raises(StreamingQueryException, match="checkpoint that .* is lost"):
        job(spark, data_dir, restored_dir)


def test_polling_stream_processes_new_files_with_aqe_enabled(
    spark, tmp_path, output_dir
):
    data_dir = write_tables(tmp_path / "data", {CLAIMS: [{"claim_id": 0}]})
    batch_results = []

    def process_batch(batch_df, progress):
        batch_results.append(
            (
                batch_df.first().claim_id,
                "AdaptiveSparkPlan" in get_final_plan(batch_df.distinct()),
            )
        )
        if progress["batch_id"] == 1:
            raise OSError("stopped for the test")
        write_tables(data_dir, {CLAIMS: [{"claim_id": 1}]})

    claims_df = CLAIMS.read_stream(spark, data_dir)
    trigger_options = runner.TriggerOptions(poll_interval="100 milliseconds")
    with pytest.raises(StreamingQueryException, match="stopped"):
        runner.run_stream(
            "polling",
            claims_df,
            process_batch,
            OutputFolder(spark, output_dir),
            trigger_options,
        )
    assert batch_results == [(0, True), (1, True)]
