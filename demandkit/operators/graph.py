"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root): each linked node with the smallest node it is connected to.

    ``links`` has two columns of the same orderable type. In every round each
    component joins the smallest component next to it, and links inside a
    component are dropped, so the graph shrinks quickly and no component is ever
    held in one task.
    """
    links = materialize(links.toDF("a", "b").where("a != b").distinct())
    roots = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        joined = materialize(both.groupBy(F.col("a").alias("root")).agg(F.least("a", F.min("b")).alias("next")))
        while True:  # follow chains of joined components to their end, twice as far each time
            ahead = joined.select(F.col("root").alias("next"), F.col("next").alias("after"))
            further = materialize(joined.join(ahead, "next").select("root", F.col("after").alias("next"), (F.col("after") != F.col("next")).alias("moved")))
            joined = further.select("root", "next")
            if further.where("moved").isEmpty():
                break
        roots = materialize(roots.join(joined, "root", "left").select("node", F.coalesce("next", "root").alias("root")))
        end = lambda side: joined.select(F.col("root").alias(side), F.col("next").alias(f"{side}_end"))
        links = materialize(links.join(end("a"), "a").join(end("b"), "b").select(F.col("a_end").alias("a"), F.col("b_end").alias("b"))
                            .where("a != b").distinct())
    return roots
