import pytest

from martwright.plans.audit import jobs
from martwright.sources.catalog import DDL_EVENTS
from tests.events import group_events, parse_log_and_rejects
from tests.support import (
    assert_rows,
    get_final_plan,
    read_rows,
    fail_before_commit,
    stored,
    write_tables,
)


def test_every_event_is_logged_in_order_or_rejected(spark, data_dir, output_dir):
    log, rejects = parse_log_and_rejects(data_dir)
    assert_rows(
        jobs.audit_log(spark, data_dir, output_dir),
        [(n, *row) for n, row in enumerate(log, 1)],
    )
    assert_rows(stored(spark, output_dir, "audit_rejects"), rejects)
    assert_rows(jobs.audit_rejects(spark, data_dir), rejects)


def test_each_document_is_parsed_once(spark, scrambled_dir):
    assert (
        get_final_plan(jobs.audit_object_state(spark, scrambled_dir)).count(
            "ArrowEvalPython"
        )
        == 1
    )


def test_reruns_continue_sequence_and_are_idempotent(
    spark, scrambled_dir, tmp_path, output_dir, monkeypatch
):
    initial_dir = write_tables(
        tmp_path, {DDL_EVENTS: read_rows(scrambled_dir, DDL_EVENTS)[:200]}
    )
    jobs.audit_log(spark, initial_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        fail_before_commit(patch, "audit_log")
        jobs.audit_log(spark, scrambled_dir, output_dir)

    initial_log, _ = parse_log_and_rejects(initial_dir)
    full_log, rejects = parse_log_and_rejects(scrambled_dir)
    expected = [
        (n, *row) for n, row in enumerate(dict.fromkeys(initial_log + full_log), 1)
    ]
    for _ in range(2):
        assert_rows(jobs.audit_log(spark, scrambled_dir, output_dir), expected)
    assert_rows(stored(spark, output_dir, "audit_rejects"), rejects)


def test_object_state_aggregates_audit_log(spark, data_dir):
    log, _ = parse_log_and_rejects(data_dir)
    expected = []
    for (schema, object_name), changes in group_events(
        log, lambda *fields: fields[3:]
    ).items():
        timestamps, users, events = zip(*changes)
        latest = (timestamps[-1], events[-1], users[-1], events[-1].startswith("DROP_"))
        if object_name is not None:
            expected.append(
                (
                    schema,
                    object_name,
                    len(changes),
                    len(set(users)),
                    timestamps[0],
                    *latest,
                )
            )
    assert_rows(jobs.audit_object_state(spark, data_dir), expected)
