"""Deals rows into shards that all hold the same mixture of sources, in numbers at most one apart.

The rows of each source are shuffled by a seeded hash and ranked. A row's rank divided by the size of its source says
how far through the source it stands, so sorting all rows by that fraction interleaves the sources in proportion:
every stretch of the order holds each source's share. The order is cut into stretches of equal length, the shards.

No source is ranked in one place: a source's rows are ranked within ranges of their hash, and so are all rows within
ranges of the fraction; only the counts of the ranges are summed up. All columns travel with their rows, so leave long
texts out where only the places are wanted.

Defined results for unusual rows: a null source counts as an empty one; every row counts, so equal rows get places of
their own and may go to different shards; with fewer rows than shards, some shards are empty. Columns of the input
that are named ``shard`` or ``slot`` are replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sftloom.sources.tables import read_table

RANGE_BITS = 12


def interleave(rows: DataFrame, n_shards: int, order: Sequence[str], source: str = "source", seed: int = 42) -> DataFrame:
    """Adds ``shard`` (from 0) and ``slot``, a row's place in its shard (from 0, without gaps).

    ``order`` names the columns that tell rows apart; the shuffle depends on them and the seed alone, so reruns and
    other partitionings give the same shards.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    stratum = F.coalesce(F.col(source).cast("string"), F.lit(""))
    # The hash picks the range by its highest bits; within a range, its signed order is the order of the others.
    keyed = rows.select(F.struct(*kept).alias("row"), stratum.alias("stratum"), F.xxhash64(F.lit(seed), *order).alias("h"))
    keyed = keyed.withColumn("range", F.shiftrightunsigned("h", 64 - RANGE_BITS))
    in_range = Window.partitionBy("stratum", "range").orderBy("h", *(F.col(f"row.{c}") for c in order))
    before = Window.partitionBy("stratum").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = keyed.groupBy("stratum", "range").agg(F.count(F.lit(1)).alias("n")).select(
        "stratum", "range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy("stratum")).alias("size"))
    ranked = keyed.withColumn("rank", F.row_number().over(in_range) - 1).join(sizes, ["stratum", "range"])
    # Sources start at different points of their first step, so that many small ones do not all fall into one shard.
    start = F.pmod(F.xxhash64(F.lit(seed), "stratum"), F.lit(1 << 20)) / F.lit(float(1 << 20))
    fraction = (F.col("before") + F.col("rank") + start) / F.col("size")
    ranked = ranked.select("row", "stratum", "h", fraction.alias("fraction")).withColumn("range", F.floor(F.col("fraction") * (1 << RANGE_BITS)))

    counts = ranked.groupBy("range").agg(F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range of the fraction, 4,097 at most.
    offsets = counts.select("range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"), F.sum("n").over(Window.partitionBy()).alias("size"))
    in_range = Window.partitionBy("range").orderBy("fraction", "stratum", "h", *(F.col(f"row.{c}") for c in order))
    placed = ranked.withColumn("rank", F.row_number().over(in_range) - 1).join(F.broadcast(offsets), "range").withColumn("at", F.col("before") + F.col("rank"))
    shard = F.expr(f"at * {int(n_shards)} div size")
    # The least place that the rule above gives to the shard.
    first = F.expr(f"(shard * size + {int(n_shards) - 1}) div {int(n_shards)}")
    return placed.withColumn("shard", shard).select("row.*", F.col("shard").cast("int").alias("shard"), (F.col("at") - first).cast("long").alias("slot"))


def write_shards(docs: DataFrame, folder: str, n_shards: int, order: Sequence[str] = ("doc_id", "text"), source: str = "source",
                 seed: int = 42, rows_per_file: int = 100_000) -> DataFrame:
    """Writes the rows as Parquet folders ``shard=0``, ``shard=1`` and so on, files in the order of ``slot``; returns what was written."""
    placed = interleave(docs, n_shards, order, source, seed)
    placed = placed.repartition("shard", F.floor(F.col("slot") / rows_per_file)).sortWithinPartitions("shard", "slot")
    placed.write.mode("overwrite").partitionBy("shard").parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def sharded_documents(spark: SparkSession, tables_dir: str, n_shards: int = 8) -> DataFrame:
    """Shard and place of every document, with the size and checksum of its text; shards hold equal numbers of rows."""
    text = F.coalesce("text", F.lit(""))
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return interleave(docs, n_shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "source")
