"""Audit log aggregations by database object and by day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, struct, to_date

from martwright.functions import alias_columns
from martwright.functions.dates import year_month
from martwright.functions.text import normalize_text
from martwright.plans.audit.log import accepted, parse_events

ACTIVITY_KEY = ("post_date", "db_user", "event")


def summarize_object_states(events: DataFrame) -> DataFrame:
    """Return the change count, distinct user count and latest change for each database object.

    Event documents are parsed before the shuffle, so only a few short fields are shuffled.
    """
    changes = accepted(parse_events(events)).filter("object_name IS NOT NULL")
    normalized_cols = [
        normalize_text(name).alias(name)
        for name in ("event", "schema_name", "object_name")
    ]
    return (
        changes.select("event_id", "posted_at", "db_user", *normalized_cols)
        .distinct()
        .groupBy("schema_name", "object_name")
        .agg(
            *alias_columns(
                event_count=count("*"),
                user_count=count_distinct("db_user"),
                first_time=F.min("posted_at"),
                latest=F.max(struct("posted_at", "event_id", "event", "db_user")),
            )
        )
        .selectExpr(
            "* EXCEPT (latest)",
            "latest.posted_at AS last_time",
            "latest.event AS last_event",
            "latest.db_user AS last_user",
            "startswith(latest.event, 'DROP_') AS is_dropped",
        )
    )


def aggregate_daily_activity(changes: DataFrame) -> DataFrame:
    """Count events per day, user and event type. The input must be parsed and deduplicated."""
    group_cols = alias_columns(
        post_month=year_month("posted_at"),
        post_date=to_date("posted_at"),
        db_user="db_user",
        event=normalize_text("event"),
    )
    return changes.groupBy(*group_cols).agg(
        *alias_columns(
            event_count=count("*"),
            first_time=F.min("posted_at"),
            last_time=F.max("posted_at"),
        )
    )


def add_activity(stored: DataFrame, more: DataFrame) -> DataFrame:
    """Merge two ``aggregate_daily_activity`` results computed from disjoint sets of events."""
    return (
        stored.unionByName(more)
        .groupBy("post_month", *ACTIVITY_KEY)
        .agg(
            *alias_columns(
                event_count=F.sum("event_count"),
                first_time=F.min("first_time"),
                last_time=F.max("last_time"),
            )
        )
    )
