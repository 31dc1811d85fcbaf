"""Connected components of links between numbered rows, computed by Spark."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .texts import stored


def components(links: DataFrame) -> DataFrame:
    """(row, component) for the rows in ``links`` (a, b): the smallest row that links lead to.

    Each round points every row's neighbours at the smallest of them, first the larger
    ones, then the smaller; that ends when every row points straight at its component.
    Minima are taken before rows move, so a row with very many links is no hot spot.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m")))
        large = stored(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b")
        links = stored(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        # Done when every row has one link, and leads to a row without any.
        ends = links.select("a", F.lit(1).alias("begins")).union(links.select("b", F.lit(0)))
        ends = ends.groupBy("a").agg(F.sum("begins").alias("begins"), F.count("*").alias("count"))
        if ends.where("begins > 1 OR (begins = 1 AND count > 1)").isEmpty():
            roots = links.select(F.col("b").alias("row")).distinct()
            return links.select(F.col("a").alias("row"), F.col("b").alias("component")).union(
                roots.select("row", F.col("row").alias("component")))
