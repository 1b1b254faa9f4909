"""Entry points for the audit-trail jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.plans.audit.log import AuditLog, parse_events, rejected
from martwright.plans.audit.summaries import summarize_object_states
from martwright.sources.catalog import DDL_EVENTS
from martwright.sources.published import OutputFolder


def audit_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse schema-change events from XML and append new ones to the audit log with sequential ids."""
    log = AuditLog(OutputFolder(spark, output_dir))
    log.append(DDL_EVENTS.read(spark, data_dir))
    return log.read()


def audit_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schema-change events that fail validation, with the rejection reason."""
    return rejected(parse_events(DDL_EVENTS.read(spark, data_dir))).distinct()


def audit_object_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each database object: its change count, who last changed it and whether it was dropped."""
    return summarize_object_states(DDL_EVENTS.read(spark, data_dir))
