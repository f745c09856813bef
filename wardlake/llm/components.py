"""Connected components by alternating small-star and large-star steps (Kiveris et al., 2014)."""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when, xxhash64

from wardlake.operators.skew import NARROW_BROADCAST_ROWS, salted_lookup_join
from wardlake.sources.scratch import (
    materialize,
    materialize_with_count,
    release_materialized,
)


def connected_components(
    pairs: DataFrame, broadcast_rows: int = NARROW_BROADCAST_ROWS
) -> DataFrame:
    """Map each non-root ``node`` in ``pairs`` to its ``root``, the smallest node in its component.

    ``pairs`` is an edge list with two numeric columns. The edge count never increases, and the number of iterations is
    logarithmic in the length of the longest path.
    """
    oriented = pairs.select(
        greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias("root")
    )
    edges = materialize(oriented.filter("node != root").distinct())
    for endpoint in cycle(("node", "root")):
        endpoints = edges.selectExpr("stack(2, node, root, root, NULL) AS (at, lower)")
        node_stats = endpoints.groupBy("at").agg(
            F.min("lower").alias("lowest"), count("*").alias("degree")
        )
        # The graph has converged to stars once every node with a smaller neighbour has degree 1.
        active_nodes, active_count = materialize_with_count(
            node_stats.filter("lowest IS NOT NULL AND degree > 1")
        )
        if not active_count:
            release_materialized(active_nodes)
            return edges
        salt_hash = xxhash64("node", "root")
        joined = salted_lookup_join(
            edges.withColumn("at", col(endpoint)),
            active_nodes,
            ["at"],
            "degree",
            salt_hash,
            "left",
            broadcast_rows,
        )
        # Link the opposite endpoint to the joined endpoint's smallest neighbour. Joining on the larger endpoint is the
        # small-star step; joining on the smaller one is the large-star step.
        relinked_node = when(
            col("lowest") < col("root"), col("root" if endpoint == "node" else "node")
        )
        relinked = joined.select(
            coalesce(relinked_node, "node").alias("node"),
            coalesce("lowest", "root").alias("root"),
        )
        edges, previous_edges = materialize(relinked.distinct()), edges
        release_materialized(previous_edges, active_nodes)
