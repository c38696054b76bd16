"""Connected components of a table of links, by contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopkeep.sources.durable import written


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node in ``links`` (``a``,
    ``b``, both long and never NULL). Nodes without links are not listed.

    Every round hooks each group to its smallest neighbour and merges the groups, so the links
    between groups shrink geometrically and long chains end after few rounds. Each round's
    tables are written below ``folder``.
    """
    edges = written(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(),
                    folder, "links-0")
    labels = written(links.select(F.explode(F.array("a", "b")).alias("node")).distinct()
                     .withColumn("component", F.col("node")), folder, "labels-0")
    step = 0
    while not edges.isEmpty():
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = written(both.groupBy("a").agg(F.min("b").alias("b")).select(
            F.col("a").alias("group"), F.least("a", "b").alias("into")), folder, f"hooks-{step}")
        further = hooks.select(F.col("group").alias("into"), F.col("into").alias("last"))
        hooks = written(hooks.join(further, "into").select("group", F.col("last").alias("into")), folder, f"jumps-{step}")

        def moved(df: DataFrame, column: str) -> DataFrame:
            found = df.join(hooks.withColumnRenamed("group", column), column, "left")
            return found.withColumn(column, F.coalesce("into", column)).drop("into")

        labels = written(moved(labels, "component").select("node", "component"), folder, f"labels-{step}")
        edges = written(moved(moved(edges, "a"), "b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                        .where("a <> b").distinct(), folder, f"links-{step}")
    return labels
