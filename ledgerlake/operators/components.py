"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge count
never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.joins import join_skewed
from ledgerlake.sources.scratch import Scratch


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node id in its component.

    ``edges_df`` has two columns of node ids. Roots and isolated nodes are omitted from the result.
    """
    scratch = Scratch(edges_df.sparkSession, "components")
    node_cols = edges_df.columns
    edges_df = scratch.keep_only(
        edges_df.select(
            F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
        )
        .filter("node != root")
        .distinct()
    )
    while True:
        edges_df = scratch.keep_only(
            _small_star(_large_star(edges_df.select("node", "root")))
        )
        if edges_df.filter("moved").isEmpty():
            return edges_df.select("node", "root")


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    """Find each node's smallest neighbour. Unlike a window, an aggregate reduces hot nodes before the shuffle."""
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reconnect each edge from its smaller endpoint to that endpoint's smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return join_skewed(edges_df, min_neighbours_df, ["root"], "left").select(
        "node",
        F.coalesce("least", "root").alias("root"),
        F.isnotnull("least").alias("moved"),
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    is_min_neighbour = F.col("root") == F.col("least")
    return (
        join_skewed(edges_df, _min_neighbours(edges_df), ["node"])
        .groupBy(
            F.when(is_min_neighbour, F.col("node"))
            .otherwise(F.col("root"))
            .alias("node"),
            F.col("least").alias("root"),
        )
        .agg(F.bool_or(F.col("moved") | ~is_min_neighbour).alias("moved"))
    )
