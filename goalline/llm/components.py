"""Connected components of a link table, by alternating star contractions.

Each pass points the neighbours of every node at the smallest of them, first the
larger neighbours and then the smaller ones, until only stars are left.  Links
stay a distributed table throughout; every pass is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goalline.llm.storage import written


def _only_stars(links: DataFrame) -> bool:
    """Whether every node has one root and no root has a root itself."""
    ends = links.select("node", "root").unionByName(links.select(F.col("root").alias("node"), F.col("root").alias("root")))
    return ends.groupBy("node").agg(F.min("root").alias("a"), F.max("root").alias("b")).where("a != b").isEmpty()


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for every node but the roots.

    ``links`` has the columns ``a`` and ``b``; direction, repeats and nulls don't matter.
    """
    stars = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
    stars = written(stars.distinct(), "components")
    while not _only_stars(stars):
        both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.least("node", F.min("root")).alias("least"))
        larger = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        larger = larger.where("node != root").distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        own = least.select("node", F.col("least").alias("root"))
        stars = written(smaller.unionByName(own).distinct(), "components")
    return stars
