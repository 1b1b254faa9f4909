"""Entry points for the streaming jobs. Each returns a snapshot of its table when the stream stops."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.operators.joins import semi_join
from martwright.operators.updates import apply_deltas, merge_aggregates
from martwright.plans.audit.log import AuditLog, accepted, parse_events
from martwright.plans.audit.summaries import (
    ACTIVITY_KEY,
    add_activity,
    aggregate_daily_activity,
)
from martwright.plans.cards.book import PolicyStore
from martwright.plans.cards.requests import validate_requests
from martwright.plans.claims.jobs import DEFAULT_RULES
from martwright.plans.claims.recovery import (
    RecoveryRules,
    get_qualified_reg_numbers,
    get_unambiguous_reg_numbers,
)
from martwright.plans.claims.repair import fill_missing_reg_numbers
from martwright.plans.sales.features import (
    FEATURE_INPUTS,
    Warehouse,
    build_feature_base,
    model_series,
)
from martwright.plans.sales.totals import StoredTotals
from martwright.session import run_concurrently
from martwright.sources.catalog import (
    CARD_REQUESTS,
    CASE_STORE,
    CLAIMS,
    DDL_EVENTS,
    SALES,
)
from martwright.sources.keyed import NUM_BUCKETS
from martwright.sources.published import OutputFolder
from martwright.sources.scratch import materialize
from martwright.streaming.runner import (
    TriggerOptions,
    BatchProgress,
    is_new_batch,
    deduplicate_by_key,
    run_stream,
)

DRAIN = TriggerOptions()


def stream_sales_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DRAIN,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Incrementally update sales totals from a stream of new, revised and cancelled order lines."""
    output = OutputFolder(spark, output_dir)
    totals = StoredTotals(output, buckets)
    sales_df = SALES.read_stream(spark, data_dir, pace.files_per_batch).select(
        *totals.INPUT_COLUMNS
    )
    run_stream(
        "sales_totals",
        sales_df,
        lambda batch_df, _: totals.apply(batch_df),
        output,
        pace,
    )
    return totals.read()


def stream_model_series(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DRAIN,
) -> DataFrame:
    """Incrementally update the monthly bike-model series as sales rows arrive.

    Each batch is joined to only the customers it references, aggregated, and merged into the stored
    series, which is small: one row per model code, region and month.
    """
    output = OutputFolder(spark, output_dir)
    table = output.table("model_series")
    warehouse = Warehouse.read(spark, data_dir)
    key_columns = ["model_region", "time_index"]

    def merge_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        if is_new_batch(table, progress):
            customers_df = semi_join(warehouse.customers, batch_df, ["customer_key"])
            series_df = model_series(
                build_feature_base(
                    warehouse._replace(sales=batch_df, customers=customers_df)
                )
            )
            series_df = series_df.select(*key_columns, "quantity", "amount")
            if table.exists:
                series_df = apply_deltas(table.read(), series_df, key_columns)
            table.replace(series_df, **progress)

    sales_df = SALES.read_stream(spark, data_dir, pace.files_per_batch).select(
        *FEATURE_INPUTS
    )
    run_stream("model_series", sales_df, merge_batch, output, pace)
    return table.read()


def stream_id_cards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DRAIN,
    book_dir: str | None = None,
) -> DataFrame:
    """Serve card requests as they arrive, appending the cards for each request exactly once.

    Cards are written to ``served_cards``, and requests that cannot be served to ``unserved_requests``.
    Each batch reads only the certificates it references from the policy store in ``book_dir``. If
    ``book_dir`` is not set, a store is built once at startup.
    """
    output = OutputFolder(spark, output_dir)
    tables = (output.table("served_cards"), output.table("unserved_requests"))
    if book_dir:
        policy_store = PolicyStore.open(OutputFolder(spark, book_dir))
    else:
        policy_store = PolicyStore.publish(data_dir, output)

    def serve_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        append_tasks = [
            partial(table.append, df, **progress)
            for table, df in zip(
                tables, policy_store.serve(validate_requests(batch_df))
            )
            if is_new_batch(table, progress)
        ]
        run_concurrently(spark, *append_tasks)

    requests_df = CARD_REQUESTS.read_stream(spark, data_dir, pace.files_per_batch)
    deduplicate_and_serve = deduplicate_by_key(
        "request_id", output.table("handled_requests"), serve_batch
    )
    run_stream("id_cards", requests_df, deduplicate_and_serve, output, pace)
    return tables[0].read()


def stream_claims_repair(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DRAIN,
    rules: RecoveryRules = DEFAULT_RULES,
) -> DataFrame:
    """Append claims as they arrive, filling missing registration numbers from the static case store.

    The lookup table is built once at startup from the forms that have exactly one number.
    """
    output = OutputFolder(spark, output_dir)
    table = output.table("arrived_claims")
    qualified_df = get_qualified_reg_numbers(CASE_STORE.read(spark, data_dir), rules)
    reg_numbers_df = materialize(
        get_unambiguous_reg_numbers(qualified_df.select("tag", "number"))
    )

    def append_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        if is_new_batch(table, progress):
            table.append(
                fill_missing_reg_numbers(batch_df, reg_numbers_df, rules), **progress
            )

    claims_df = CLAIMS.read_stream(spark, data_dir, pace.files_per_batch)
    run_stream("claims_repair", claims_df, append_batch, output, pace)
    return table.read().drop("received_at")


def stream_audit_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DRAIN,
) -> DataFrame:
    """Append one numbered audit row for each schema-change event as it arrives."""
    output = OutputFolder(spark, output_dir)
    audit_log = AuditLog(output)
    events_df = DDL_EVENTS.read_stream(spark, data_dir, pace.files_per_batch)
    run_stream(
        "audit_log",
        events_df,
        lambda batch_df, _: audit_log.append(batch_df),
        output,
        pace,
    )
    return audit_log.read()


def stream_audit_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = DRAIN,
) -> DataFrame:
    """Incrementally update daily schema-change counts per user and event type as events arrive."""
    output = OutputFolder(spark, output_dir)
    table = output.table("audit_activity", partition_by="post_month")

    def merge_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        if is_new_batch(table, progress):
            counts_df = aggregate_daily_activity(accepted(batch_df))
            merge_aggregates(table, counts_df, ACTIVITY_KEY, add_activity, **progress)

    deduplicate_and_merge = deduplicate_by_key(
        "event_id", output.table("counted_events"), merge_batch
    )

    def process_batch(batch_df: DataFrame, progress: BatchProgress) -> None:
        # Parse the XML before deduplicating so that only a few small columns are shuffled.
        parsed_df = parse_events(batch_df).select(
            "event_id", "posted_at", "db_user", "event", "reason"
        )
        deduplicate_and_merge(parsed_df, progress)

    events_df = DDL_EVENTS.read_stream(spark, data_dir, pace.files_per_batch)
    run_stream("audit_activity", events_df, process_batch, output, pace)
    return table.read().drop("post_month")
