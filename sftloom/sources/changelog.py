"""Append-only change logs written by streaming micro-batches.

Each micro-batch writes its changed rows into its own ``_batch=<id>``
partition with dynamic partition overwrite, so replaying a batch after a
failure replaces exactly that batch's output and never doubles it. Readers take,
per key, the row of the latest batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sftloom.operators.latest import latest_per_key

BATCH_COL = "_batch"


def write_batch(df: DataFrame, path: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Writes ``df`` as batch ``batch_id`` of the change log at ``path``; a replay replaces the same batch.

    ``partition_by`` names columns of ``df`` to partition by ahead of the batch,
    so readers can prune to the partitions they need.
    """
    (df.withColumn(BATCH_COL, F.lit(int(batch_id)))
       .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(*partition_by, BATCH_COL).parquet(path))


def read_latest(spark: SparkSession, path: str, keys: Sequence[str], schema: StructType, where=None) -> DataFrame:
    """Per key, the row written by the latest batch; an empty result with ``schema`` if nothing was written yet.

    ``where`` filters the log before the latest row is chosen; a filter on
    partition columns prunes the files read.
    """
    try:
        log = spark.read.parquet(path)
        if where is not None:
            log = log.where(where)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema)
        raise
    latest = latest_per_key(log, list(keys), [BATCH_COL])
    return latest.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
