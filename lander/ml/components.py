"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lander.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    Each pass moves every link (a, b), a > b, on to the least neighbour of ``b``, then ties all
    lesser neighbours of each node to the least of them.  The number of passes grows with the
    logarithm of the diameter; a pass that changes nothing is the last.
    """
    a, b, least = F.col("a"), F.col("b"), F.col("least")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
    changed = True
    while changed:
        lower = edges.groupBy(a.alias("b")).agg(F.min("b").alias("least"))
        large = edges.join(lower, "b", "left").select("a", F.coalesce(least, b).alias("b"), least.isNotNull().alias("moved"))
        # Dealt by node once, which serves for dropping repeated links and for the least of the others.
        once = large.repartition("a").groupBy("a", "b").agg(F.max("moved").alias("moved"))
        tied = once.withColumn("least", F.min("b").over(Window.partitionBy("a")))
        edges, seen = materialize(
            tied.select(F.when(b == least, a).otherwise(b).alias("a"), least.alias("b"), (F.col("moved") | (b != least)).alias("changed")),
            "links",
            F.max("changed").alias("changed"),
        )
        changed = seen["changed"]
    roots = edges.select(b.alias("node"), b.alias("component")).distinct()
    return edges.select(a.alias("node"), b.alias("component")).unionAll(roots)
