"""Update registration numbers in the claims table, with a row count check before commit."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import current_user, lit, localtimestamp

from martwright.functions.text import normalize_text
from martwright.operators.integrity import ColumnRules
from martwright.operators.joins import anti_join
from martwright.operators.updates import (
    GuardedUpdateResult,
    commit_if_row_count_matches,
    update_from,
)
from martwright.plans.claims.recovery import RecoveryRules, get_unambiguous_reg_numbers
from martwright.sources.published import OutputFolder
from martwright.sources.scratch import intermediates, materialize
from martwright.sources.tables import create_local_df

PATCH_RULES = ColumnRules(
    required=("form", "reg_num"), widths={"form": 50, "reg_num": 50}
)

OUTCOME_DDL = "expected_rows bigint, matched_rows bigint, committed boolean"

Patch = DataFrame | Iterable[tuple[str, str]]


class StoredClaims:
    """The latest patched claims table, combined with any new claims from the extract.

    Each committed patch publishes the full table, with ``updated`` flagging the affected claims.
    Every attempt, committed or not, is appended to ``patch_log``.
    """

    def __init__(self, output: OutputFolder, extract: DataFrame) -> None:
        self._output = output
        self._table = output.table("claims")
        self._extract = extract.withColumn("updated", lit(False))
        self._opened_version = self._table.version

    def read(self) -> DataFrame:
        if not self._table.exists:
            return self._extract
        stored = self._table.read()
        if self._table.version > self._opened_version:
            return stored
        return stored.unionByName(self._extract.join(stored, "claim_id", "left_anti"))

    def apply(self, patch: Patch, expected_rows: int | None) -> GuardedUpdateResult:
        """Update registration numbers by form, committing only if ``expected_rows`` claims match.

        ``patch`` holds (form, registration number) pairs. Matching claims are overwritten regardless
        of their feed or existing number. Forms with conflicting numbers are skipped and written to
        ``patch_conflicts``. Raises ``ValueError`` if a patch value is null or too long.
        """
        spark = self._output.spark
        if not isinstance(patch, DataFrame):
            patch = create_local_df(spark, patch, "form string, reg_num string")
        with intermediates():
            patch_rows = materialize(patch.toDF("form", "reg_num"))
            if invalid_count := patch_rows.filter(PATCH_RULES.any_broken()).count():
                raise ValueError(
                    f"{invalid_count} patch rows have a null or overlong value"
                )
            patch_rows = patch_rows.withColumn("form", normalize_text("form"))
            unambiguous_rows = get_unambiguous_reg_numbers(patch_rows)
            updated = update_from(
                self.read(), unambiguous_rows, normalize_text("form_id"), "form"
            )
            self._output.publish(
                "patch_conflicts", anti_join(patch_rows, unambiguous_rows, ["form"])
            )
            result = commit_if_row_count_matches(self._table, updated, expected_rows)
        self._output.table("patch_log").append(
            with_audit_columns(create_local_df(spark, [result], OUTCOME_DDL))
        )
        return result


def with_audit_columns(df: DataFrame) -> DataFrame:
    """Add the ``logged_at`` timestamp and ``logged_by`` user columns."""
    return df.withColumns({"logged_at": localtimestamp(), "logged_by": current_user()})


def fill_missing_reg_numbers(
    claims: DataFrame, reg_numbers: DataFrame, rules: RecoveryRules
) -> DataFrame:
    """Backfill missing numbers from ``get_unambiguous_reg_numbers``; other claims bypass the join."""
    repaired = update_from(
        claims.filter(rules.is_missing()),
        reg_numbers,
        normalize_text("form_id"),
        "form",
    )
    complete = claims.filter(~rules.is_missing()).withColumn("updated", lit(False))
    return complete.unionByName(repaired).withColumnRenamed("updated", "repaired")
