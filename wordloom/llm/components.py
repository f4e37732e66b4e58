"""Connected components of a graph that no single machine has to hold.

Two steps take turns. The first hangs every node's larger neighbours on the smallest
node near it, the second does the same with its smaller neighbours. After a few turns
every component is a star around its smallest node. Each step needs one minimum per
node, which is combined before it is shuffled, so a node may have any number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordloom.session import new_work_dir


def _hang_larger(links: DataFrame) -> DataFrame:
    both = links.union(links.select("b", "a"))
    smallest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("root").alias("b"))


def _hang_smaller(links: DataFrame) -> DataFrame:
    """``links`` must have the larger node in ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    moved = links.join(smallest, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return moved.union(smallest)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node that is not the smallest of its component.

    ``links`` has two columns of the same sortable type, in any order; repeated links and
    links from a node to itself make no difference, links with a null are left out.
    """
    spark, path = links.sparkSession, new_work_dir(links.sparkSession, "components")
    a, b = (F.col(c) for c in links.columns)
    stars = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    before, turn = None, 0
    while True:
        stars.write.parquet(f"{path}/{turn}")
        stars = spark.read.parquet(f"{path}/{turn}")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return stars.toDF("node", "root")
        before, turn = state, turn + 1
        stars = _hang_smaller(_hang_larger(stars).distinct()).distinct()
