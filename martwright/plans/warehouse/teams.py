"""Rollups over a parent-child dimension such as employees, accounts or organisations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.hierarchy import roll_up


def compute_team_totals(employees: DataFrame, sales: DataFrame) -> DataFrame:
    """Return each employee's hierarchy depth, own sales, team size and total team sales.

    ``employees`` has a unique ``employee_key`` and a ``parent_key`` that is null for a root.
    ``sales`` has ``employee_key`` and ``amount``; rows for unknown employees are ignored. A team is
    the employee and all their direct and indirect reports.
    """
    employee_totals = sales.groupBy("employee_key").agg(F.sum("amount").alias("amount"))
    nodes = employees.join(employee_totals, "employee_key", "left").selectExpr(
        "employee_key AS node",
        "parent_key AS parent",
        "1L AS team_size",
        "coalesce(amount, 0) AS own_amount",
        "coalesce(amount, 0) AS team_amount",
    )
    return roll_up(nodes, ["team_size", "team_amount"]).selectExpr(
        "node AS employee_key",
        "parent AS parent_key",
        "depth",
        "team_size",
        "own_amount",
        "team_amount",
    )
