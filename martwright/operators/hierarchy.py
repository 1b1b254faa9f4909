"""Traverse parent-child hierarchies of arbitrary depth.

Pointer jumping keeps the number of iterations logarithmic in the depth, and each iteration holds
at most one row per node.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, nullif, struct

from martwright.operators.joins import skew_join
from martwright.sources.scratch import materialize

# Pointer jumps between materializations in find_roots; three jumps quadruple each link's span.
_JUMPS_PER_STEP = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Resolve the ``root``, ``depth`` and ``status`` of each (``node``, ``parent``) row.

    Nodes must be unique. A node whose parent is null or itself is a root. The status is ``ok`` if the
    traversal reaches a root, ``orphan`` if it reaches an unknown parent and ``cycle`` if it never ends.
    Root and depth are null unless the status is ``ok``. Roots, usually most nodes, skip the iteration.
    """
    links = materialize(
        links.select("node", nullif("parent", "node").alias("ancestor"))
    )
    roots = links.filter("ancestor IS NULL")
    pending = links.dropna().selectExpr(
        "node", "ancestor", "1L AS depth", "false AS arrived"
    )
    resolved = pending.limit(0)
    while True:
        jumps = resolved.union(pending).selectExpr(
            "node AS ancestor", "struct(ancestor, depth, arrived) AS jump"
        )
        for _ in range(_JUMPS_PER_STEP):
            pending = skew_join(pending, jumps, ["ancestor"], "left").selectExpr(
                "node",
                "coalesce(jump.ancestor, ancestor) AS ancestor",
                "depth + coalesce(jump.depth, 0) AS depth",
                "coalesce(jump.arrived, true) AS arrived",
            )
        updated = materialize(pending)
        resolved = resolved.union(updated.filter("arrived"))
        pending = updated.filter("NOT arrived")
        n_updated, n_resolved = updated.agg(count("*"), count_if("arrived")).first()
        # The topmost pending node of an acyclic chain always resolves, so if none did, only cycles remain.
        if n_resolved in (0, n_updated):
            break

    root_lookup = roots.selectExpr("node AS ancestor", "node AS root")
    with_roots = skew_join(resolved.union(pending), root_lookup, ["ancestor"], "left")
    return with_roots.selectExpr(
        "node",
        "root",
        "IF(root IS NULL, NULL, int(depth)) AS depth",
        "CASE WHEN NOT arrived THEN 'cycle' WHEN root IS NULL THEN 'orphan' ELSE 'ok' END AS status",
    ).union(roots.selectExpr("node", "node", "0", "'ok'"))


def roll_up(nodes: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Replace each measure with its sum over the node and all its descendants, and add ``depth``.

    ``node`` must be unique, ``parent`` null or another node, and measures non-null. Before iteration k,
    a node's sums cover 2**k levels; the iteration adds the sums of the nodes exactly 2**k levels below
    it. Raises ``ValueError`` if the links contain a cycle.
    """
    initial_cols = {
        "_ancestor": col("parent"),
        "depth": col("parent").isNotNull().cast("int"),
    }
    state = materialize(nodes.withColumns(initial_cols))
    while True:
        ancestors = state.selectExpr(
            "node AS _ancestor", "struct(_ancestor, depth) AS _above"
        )
        descendant_sums = (
            state.filter("_ancestor IS NOT NULL")
            .groupBy(col("_ancestor").alias("node"))
            .agg(
                struct(*(F.sum(name).alias(name) for name in measures)).alias("_below")
            )
        )
        sum_cols = {
            name: expr(f"`{name}` + coalesce(_below.`{name}`, 0)") for name in measures
        }
        jump_cols = {
            "_arrived": expr("_ancestor IS NOT NULL AND _above._ancestor IS NULL"),
            "_ancestor": col("_above._ancestor"),
            "depth": expr("depth + coalesce(_above.depth, 0)"),
        }
        state = materialize(
            skew_join(
                state.join(descendant_sums, "node", "left"),
                ancestors,
                ["_ancestor"],
                "left",
            )
            .withColumns({**sum_cols, **jump_cols})
            .drop("_above", "_below")
        )
        n_resolved, n_pending = state.agg(
            count_if("_arrived"), count("_ancestor")
        ).first()
        if not n_pending:
            return state.select(*nodes.columns, "depth")
        if not n_resolved:
            raise ValueError(
                "the parent links form a loop; find_roots shows which nodes are in it"
            )
