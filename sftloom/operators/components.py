"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftloom.sources.storage import job_dir


def connect(links: DataFrame) -> DataFrame:
    """``id, root`` for every id with a link in ``a, b``: the smallest id that it can reach.

    In each round every id tells its neighbours the smallest id next to it, and they are linked to that one instead,
    until nothing changes. The number of rounds grows with the logarithm of the longest chain. The links are written to
    the shared folder before the first round and after each, so that no round repeats the work before it.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")

    def written(found: DataFrame, name: str) -> DataFrame:
        found.where("a <> b").distinct().write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")), "links")
    state, number = None, 0
    while True:
        both = links.union(links.select("b", "a")).toDF("id", "next")
        least = both.groupBy("id").agg(F.least(F.min("next"), F.first("id")).alias("least"))
        told = both.join(least, "id").select(F.col("next").alias("a"), F.col("least").alias("b"))
        links = written(told.union(least.toDF("a", "b")), str(number))
        new = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == state:
            break
        state, number = new, number + 1
    return links.select(F.col("a").alias("id"), F.col("b").alias("root")).union(links.select("b", "b").distinct())
