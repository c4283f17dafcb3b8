"""Resolve parent-child hierarchies of any depth, including cycles and dangling parents, by pointer doubling.

Each iteration doubles the distance that a pointer covers, so a path of a million edges takes about twenty iterations.
No iteration holds more than one row per node, and the transitive closure is never materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from steplens.operators.events import union_batches
from steplens.operators.joins import lookup
from steplens.sources.workspace import materialize


def resolve_roots(nodes: DataFrame) -> DataFrame:
    """Given nodes with a unique ``id`` and a ``parent``, return ``id, status, top_id, depth``.

    The status is ``top`` if the ancestor path ends at a node without a parent, ``broken`` if it ends at one whose
    parent is unknown, and ``loop``, with null ``top_id`` and ``depth``, if it enters a cycle.
    """
    paths = nodes.selectExpr(
        "id",
        "if(parent IS NULL, 'top', NULL) AS status",
        "id AS top_id",
        "0L AS depth",
        "parent AS next",
    )
    previous_count = None
    unresolved_count = paths.filter("status IS NULL").count()
    # Depths are contiguous, so if an iteration resolves no path, no longer path can be resolved either.
    while unresolved_count not in (0, previous_count):
        paths = materialize(
            paths.filter("status IS NOT NULL").unionByName(
                _extend_unresolved_paths(paths)
            )
        )
        previous_count = unresolved_count
        unresolved_count = paths.filter("status IS NULL").count()
    return paths.selectExpr(
        "id",
        "coalesce(status, 'loop') AS status",
        "if(status IS NULL, NULL, top_id) AS top_id",
        "if(status IS NULL, NULL, depth) AS depth",
    )


def _extend_unresolved_paths(paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the current path of its ``next`` node."""
    next_paths = paths.selectExpr(
        "id AS next", "struct(status, top_id, depth, next) AS onward"
    )
    return lookup(
        paths.filter("status IS NULL"), next_paths, ["next"], spread_by="id"
    ).selectExpr(
        "id",
        "if(onward IS NULL, 'broken', onward.status) AS status",
        "coalesce(onward.top_id, top_id) AS top_id",
        "depth + zeroifnull(1 + onward.depth) AS depth",
        "onward.next AS next",
    )


def aggregate_descendants(nodes: DataFrame) -> DataFrame:
    """Given nodes with a unique ``id``, a ``parent`` and an ``amount``, aggregate over each node's descendants.

    Returns ``id, children, descendants, total, greatest`` for the nodes that have descendants. The last two are null
    when no descendant has an amount. The nodes in a cycle are one another's descendants.
    """
    nodes = nodes.withColumn("parent", F.nullif("parent", "id"))
    child_totals = nodes.groupBy(F.col("parent").alias("id")).agg(
        F.expr("count(*) AS descendants"),
        F.expr("count(amount) AS amounts"),
        F.expr("zeroifnull(sum(amount)) AS total"),
        F.expr("max(amount) AS greatest"),
    )
    internal_nodes = nodes.selectExpr(
        "id", "amount", "parent AS jump", "id AS loop"
    ).join(child_totals, "id")
    internal_nodes = _propagate_totals(
        materialize(internal_nodes.withColumn("children", F.col("descendants")))
    )
    tree_nodes = internal_nodes.filter("NOT fed")
    cycle_nodes = internal_nodes.filter("fed")
    return union_batches(
        tree_nodes, _compute_cycle_totals(nodes, tree_nodes, cycle_nodes)
    ).selectExpr(
        "id",
        "children",
        "descendants",
        "if(amounts > 0, total, NULL) AS total",
        "greatest",
    )


def _propagate_totals(internal_nodes: DataFrame) -> DataFrame:
    """Propagate totals up by 1, 2, 4, ... edges until only nodes in cycles still receive updates (``fed``).

    Sums within a cycle are overcounted and invalid, but by then each cycle node's ``loop`` is its cycle's smallest id.
    """
    previous_count = None
    while True:
        next_pointers = internal_nodes.selectExpr(
            "id AS jump", "jump AS next_jump", "loop AS next_loop"
        )
        by_ancestor = internal_nodes.filter("jump IS NOT NULL").groupBy(
            F.col("jump").alias("id")
        )
        incoming_totals = by_ancestor.agg(
            F.expr("try_sum(descendants) AS more_descendants"),
            F.expr("try_sum(amounts) AS more_amounts"),
            F.expr("try_sum(total) AS more_total"),
            F.expr("max(greatest) AS more_greatest"),
            F.expr("count(*) AS senders"),
        )
        internal_nodes = materialize(
            lookup(internal_nodes, next_pointers, ["jump"], spread_by="id")
            .join(incoming_totals, "id", "left")
            .selectExpr(
                "id",
                "amount",
                "children",
                "next_jump AS jump",
                "least(loop, next_loop) AS loop",
                "try_add(descendants, zeroifnull(more_descendants)) AS descendants",
                "try_add(amounts, zeroifnull(more_amounts)) AS amounts",
                "try_add(total, zeroifnull(more_total)) AS total",
                "greatest(greatest, more_greatest) AS greatest",
                "senders IS NOT NULL AS fed",
                "next_loop < loop AS renamed",
            )
        )
        active_count, relabelled_count = internal_nodes.selectExpr(
            "count_if(fed)", "count_if(fed AND renamed)"
        ).first()
        if not active_count or (
            active_count == previous_count and not relabelled_count
        ):
            return internal_nodes
        previous_count = active_count


def _compute_cycle_totals(
    nodes: DataFrame, tree_nodes: DataFrame, cycle_nodes: DataFrame
) -> DataFrame:
    """For each node in a cycle, aggregate over the cycle and its attached subtrees, excluding the node itself."""
    children = lookup(
        nodes,
        cycle_nodes.selectExpr("id AS parent", "loop"),
        ["parent"],
        spread_by="id",
        how="inner",
    )
    subtrees = children.join(
        tree_nodes.drop("amount", "loop"), "id", "left"
    ).selectExpr(
        "loop",
        "1 + zeroifnull(descendants) AS descendants",
        "nvl2(amount, 1, 0) + zeroifnull(amounts) AS amounts",
        "zeroifnull(amount) + zeroifnull(total) AS total",
        "greatest(amount, greatest) AS greatest",
    )
    rank = F.row_number().over(Window.partitionBy("loop").orderBy(F.desc("greatest")))
    second_largest = (
        subtrees.withColumn("place", rank)
        .filter("place = 2")
        .selectExpr("loop", "greatest AS runner_up")
    )
    cycles = (
        union_batches(subtrees, second_largest)
        .groupBy("loop")
        .agg(
            *(F.sum(name).alias(name) for name in ("descendants", "amounts", "total")),
            *(F.max(name).alias(name) for name in ("greatest", "runner_up")),
        )
    )
    return lookup(
        cycle_nodes.select("id", "amount", "children", "loop"),
        cycles,
        ["loop"],
        spread_by="id",
    ).selectExpr(
        "id",
        "children",
        "descendants - 1 AS descendants",
        "amounts - nvl2(amount, 1, 0) AS amounts",
        "total - zeroifnull(amount) AS total",
        "if(amount = greatest, runner_up, greatest) AS greatest",
    )
