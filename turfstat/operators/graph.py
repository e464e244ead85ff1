"""Connected components by contracting edges until none is left.

Each round points every node at its smallest neighbour, shortens these
pointers, and replaces the ends of all edges by what they point at.  Long
chains shrink to a fraction in every round, so the number of rounds grows with
the logarithm of a component's diameter, and the loop ends only when no edge
joins two different labels.  Rounds are written to the shared checkpoint
folder: plans stay short and a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from turfstat.session import materialize, tidy


@tidy
def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every end of an edge (``src, dst``, undirected, one type).

    ``component`` is the smallest node that can be reached.
    """
    links = materialize(edges.select("src", "dst").where("src is not null and dst is not null").distinct(), "links")
    labels = links.select(F.col("src").alias("node")).union(links.select("dst")).distinct().withColumn("component", F.col("node"))
    links = links.where("src != dst")
    while not links.isEmpty():
        both = links.union(links.select("dst", "src"))
        nearest = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("parent"))
        parents = nearest.select("node", F.least("node", "parent").alias("parent"))
        above = parents.toDF("parent", "above")
        shorter = materialize(parents.join(above, "parent").select("node", F.col("above").alias("parent")), "parents")
        labels = labels.join(shorter.toDF("component", "parent"), "component", "left").select(
            "node", F.coalesce("parent", "component").alias("component"))
        ends = links.join(shorter.toDF("src", "a"), "src").join(shorter.toDF("dst", "b"), "dst").select("a", "b")
        upwards = shorter.join(shorter.toDF("parent", "b"), "parent").select(F.col("parent").alias("a"), "b")
        links = ends.union(upwards).where("a != b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
        links = materialize(links.distinct(), "links")
    return labels


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component of every node.

    ``nodes``: ``node string, weight bigint`` (weight may be null);
    ``edges``: ``src string, dst string`` (undirected).  Returns ``node,
    component, min_weight``: ``component`` is the smallest node id of the
    component, ``min_weight`` the smallest non-null weight in it.
    """
    known = nodes.join(components(edges), "node", "left").select("node", F.coalesce("component", "node").alias("label"), "weight")
    weights = known.groupBy("label").agg(F.min("weight").alias("min_weight"))
    return known.join(weights, "label").select("node", F.col("label").alias("component"), "min_weight")
