"""Connected components using the alternating large-star/small-star algorithm.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from heliolake.llm.frames import materialize_lookup, stored
from heliolake.sources.outputs import scratch_table


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Roots and nodes with only self-loops are omitted. The number of iterations is logarithmic in the
    component size, the edge count never grows, and a node's neighbours are only combined through
    partial aggregation.
    """
    non_loop_edges = edges.toDF("one", "other").where("one != other")
    directed_edges = non_loop_edges.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    # Each iteration reads from Parquet so Spark has accurate size statistics. A checkpoint would keep the size
    # estimate, which every join squares, so the planner would soon be multiplying numbers with millions of digits.
    with ExitStack() as stack:
        stars = stack.enter_context(scratch_table(directed_edges.distinct()))
        while not _is_star_forest(stars):
            stars = stack.enter_context(
                scratch_table(_small_star(stored(_large_star(stars))))
            )
        return stored(stars)


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return materialize_lookup(edges.groupBy("node").agg(F.min("root").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_min_neighbours(edges).toDF("root", "least"), "root", "left")
    return joined.selectExpr("node", "coalesce(least, root) AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr(
        "if(root = least, node, root) AS node", "least AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "inline(array(struct(node, 1 AS up), struct(root AS node, 0 AS up)))"
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("up").alias("up"), count("*").alias("edges")
    )
    return degrees.where("up > 0 AND edges > 1").isEmpty()
