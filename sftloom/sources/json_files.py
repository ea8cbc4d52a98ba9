"""JSON Lines datasets: reading, writing, publishing and describing them."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def read_jsonl_splits(spark: SparkSession, paths: Mapping[str, str], schema=None) -> DataFrame:
    """Named JSON Lines datasets as one DataFrame with a ``split`` column; a malformed line fails the job.

    The schema is inferred when not given; an empty dataset reads as ``text string``.
    """
    frames = []
    for split, path in paths.items():
        reader = spark.read.option("mode", "FAILFAST")
        if schema is not None:
            df = reader.schema(schema).json(path)
        else:
            df = reader.json(path)
            if not df.columns:
                df = spark.read.schema("text string").json(path)
        frames.append(df.withColumn("split", F.lit(split)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def write_jsonl_splits(df: DataFrame, out_uri: str, names: Mapping[str, str] | None = None,
                       text_col: str = "text", mode: str = "overwrite", order_by=None) -> dict[str, str]:
    """Writes one ``{"text": ...}`` object per line, one dataset folder per split, an empty split included.

    Each split is written separately because a partitioned write makes no folder
    for an empty split. With ``mode="overwrite"`` a rerun replaces partial output.
    ``order_by`` fixes the line order across the part files (a distributed sort).
    Returns ``{split: path}``.
    """
    names = dict(names or {"train": "train.jsonl", "eval": "eval.jsonl"})
    paths = {}
    for split, name in names.items():
        path = f"{out_uri.rstrip('/')}/{name}"
        part = df.where(F.col("split") == split)
        if order_by:
            part = part.orderBy(*([order_by] if isinstance(order_by, str) else order_by))
        part.select(text_col).write.mode(mode).json(path)
        paths[split] = path
    return paths


def publish_splits(spark: SparkSession, routes: Mapping[str, tuple[str, str]]) -> DataFrame:
    """Copies each split's lines unchanged from source to destination; one failure does not stop the others.

    Returns ``split, dest, ok, n_rows, error``. The copy itself counts the lines and sums their hashes while it reads
    the source, once; what then stands at the destination must give the same figures.
    """
    figures = (F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("value").cast("decimal(38,0)")).alias("hashes"))
    rows = []
    for split, (src, dest) in routes.items():
        try:
            copied = Observation()
            spark.read.text(src).observe(copied, *figures).write.mode("overwrite").text(dest)
            there = spark.read.text(dest).agg(*figures).first()
            ok = there.asDict() == copied.get
            rows.append((split, dest, ok, there.n, None if ok else f"{there.n} lines arrived of {copied.get['n']}, or some were changed"))
        except Exception as exc:  # a failing split is reported and the next one still runs
            rows.append((split, dest, False, None, f"{type(exc).__name__}: {str(exc).splitlines()[0][:500]}"))
    return spark.createDataFrame(rows, "split string, dest string, ok boolean, n_rows bigint, error string")


def describe_dataset(df: DataFrame, by: str = "split", splits=None) -> DataFrame:
    """Features and size per split: ``split, column, data_type, n_rows, n_null`` in one aggregation."""
    cols = [f for f in df.schema.fields if f.name != by]
    aggs = [F.count(F.lit(1)).alias("n_rows")] + [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"n_null_{i}")
                                                  for i, f in enumerate(cols)]
    counted = df.groupBy(by).agg(*aggs)
    if splits is not None:
        wanted = df.sparkSession.createDataFrame([(s,) for s in splits], f"{by} string")
        counted = wanted.join(counted, by, "left")
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("data_type"),
                              F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
                              F.coalesce(F.col(f"n_null_{i}"), F.lit(0)).cast("long").alias("n_null"))
                     for i, f in enumerate(cols)])
    return counted.select(by, F.inline(rows))
