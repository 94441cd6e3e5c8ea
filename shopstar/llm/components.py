"""Connected components of a large edge list, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstar.llm.text import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (a, b: long), as node and root.

    Each round points every node at its smallest neighbour, or itself, and merges the edges
    accordingly; chains of any length shrink by a constant factor a round. Only aggregates and
    equi-joins are used, and each round is written to the shared folder. Loops and repeated edges
    do no harm; null ends are dropped; no edges give no nodes.
    """
    edges = stored(edges.select("a", "b").where("a is not null and b is not null").distinct(),
                   "edges")
    roots = None
    while True:
        both = edges.union(edges.select("b", "a"))
        point = stored(both.groupBy(F.col("a").alias("node")).agg(
            F.least("node", F.min("b")).alias("root")), "components")
        if roots is None:
            roots = point
        else:
            roots = stored(roots.alias("r").join(
                point.alias("p"), F.col("r.root") == F.col("p.node"), "left").select(
                "r.node", F.coalesce("p.root", "r.root").alias("root")), "components")
        left, right = point.toDF("a", "ra"), point.toDF("b", "rb")
        edges = stored(edges.join(left, "a").join(right, "b").where("ra <> rb")
                       .select(F.col("ra").alias("a"), F.col("rb").alias("b")).distinct(), "edges")
        if edges.isEmpty():
            return roots
