"""Connected components by alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never grows,
and a path shrinks by a constant factor per iteration, so long paths and large components are both cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from steplens.operators.joins import lookup
from steplens.sources.workspace import materialize


def find_connected_components(edges: DataFrame) -> DataFrame:
    """For undirected edges ``(a, b)``, return ``node, root``, where the root is the component's smallest node.

    Roots themselves, and nodes with only self-loops, are omitted.
    """
    edges = materialize(
        edges.filter("a != b")
        .selectExpr("greatest(a, b) AS high", "least(a, b) AS low")
        .distinct()
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.selectExpr("high AS node", "low AS root")


def _get_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the lower endpoint of each edge with that node's smallest neighbour, if it has a smaller one."""
    return lookup(
        edges, _get_min_neighbours(edges, "low"), ["low"], spread_by="high"
    ).selectExpr(
        "high",
        "coalesce(smallest, low) AS low",
        "smallest IS NOT NULL AS moved",
        "low AS previous_low",
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and connect its other lower neighbours to that neighbour."""
    return (
        lookup(
            edges,
            _get_min_neighbours(edges, "high"),
            ["high"],
            spread_by="previous_low",
        )
        .selectExpr(
            "if(low = smallest, high, low) AS high",
            "smallest AS low",
            "moved OR low != smallest AS moved",
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
