"""Parse schema-change events and maintain the sequentially numbered audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from martwright.functions import alias_columns
from martwright.functions.text import truncate_text, first_matching_name
from martwright.functions.xml import xml_children
from martwright.operators.ordering import assign_row_numbers
from martwright.operators.updates import deduplicate_new_records
from martwright.session import run_concurrently
from martwright.sources.published import OutputFolder
from martwright.sources.scratch import intermediates, materialize

# The root element of an event's XML, and the child elements extracted for the log.
EVENT_ROOT = "EVENT_INSTANCE"
EVENT_CHILDREN = ("EventType", "SchemaName", "ObjectName", "TSQLCommand")

# Maximum length of a database identifier.
NAME_WIDTH = 128


def parse_events(events: DataFrame) -> DataFrame:
    """Add ``event``, ``schema_name``, ``object_name``, ``tsql`` and, for invalid events, a ``reason``."""
    reason = first_matching_name(
        {
            "no_xml": col("event_xml").isNull(),
            "malformed": col("xml.root").isNull(),
            "wrong_root": col("xml.root") != EVENT_ROOT,
            "no_event_type": col("xml.EventType").isNull(),
            "no_command": col("xml.TSQLCommand").isNull(),
        }
    )
    return events.withColumn("xml", xml_children("event_xml", EVENT_CHILDREN)).select(
        *events.columns,
        *alias_columns(
            event=truncate_text("xml.EventType", NAME_WIDTH),
            schema_name=truncate_text("xml.SchemaName", NAME_WIDTH),
            object_name=truncate_text("xml.ObjectName", NAME_WIDTH),
            tsql="xml.TSQLCommand",
            reason=reason,
        ),
    )


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter("reason IS NULL")


def rejected(parsed: DataFrame) -> DataFrame:
    invalid_events = parsed.filter("reason IS NOT NULL")
    return invalid_events.select(
        "event_id", "posted_at", "db_user", "reason", "event_xml"
    )


class AuditLog:
    """The append-only ``audit_log`` table, and the ``audit_rejects`` table for invalid events.

    Events already in either table are skipped. This makes redeliveries and reruns idempotent,
    even after a failure between the two appends.
    """

    def __init__(self, output: OutputFolder) -> None:
        self._log = output.table("audit_log")
        self._rejects = output.table("audit_rejects")

    def append(self, events: DataFrame) -> None:
        new_events = deduplicate_new_records(
            events, "event_id", self._log, self._rejects
        )
        with intermediates():
            parsed = materialize(parse_events(new_events))
            run_concurrently(
                self._log.spark,
                lambda: self._append_numbered(accepted(parsed)),
                lambda: self._rejects.append(rejected(parsed)),
            )

    def read(self) -> DataFrame:
        return self._log.read()

    def _append_numbered(self, events: DataFrame) -> None:
        """Append events with consecutive ids after the highest stored id, ordered by time and event id."""
        last_id = self._log.notes.get("last_id", 0)
        order_by = ["posted_at", "event_id"]
        ids = assign_row_numbers(
            events.select(*order_by), order_by, "database_log_id", start=last_id + 1
        )
        entries = events.join(ids.rows.drop("posted_at"), "event_id").selectExpr(
            "database_log_id",
            "event_id",
            "posted_at AS post_time",
            "db_user AS database_user",
            "event",
            "schema_name",
            "object_name",
            "tsql",
            "event_xml AS xml_event",
        )
        self._log.append(entries, last_id=last_id + ids.row_count)
