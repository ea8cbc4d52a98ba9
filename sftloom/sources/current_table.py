"""A persistent current-records table kept up to date by merging loads.

Layout under the target folder:

* ``loads/bucket=<b>/load=<id>/`` — every merged load, kept as it came;
* ``current/bucket=<b>/`` — one row per ``record_id``: its latest version,
  ``n_loads`` and ``first_ingested_at``.

Records are spread over ``n_buckets`` by a hash of ``record_id``; choose it so
that a bucket's history stays around a gigabyte (the default suits tens of GB). A merge
writes its load's partitions, then recomputes only the buckets the load touched,
with dynamic partition overwrite. Both writes replace exactly what a failed or
repeated merge of the same ``load_id`` wrote, so merging a load again, or
merging the same rows in one load or many, leaves the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.operators.latest import current_records

DEFAULT_BUCKETS = 64
# Writers per bucket and load, so that one heavily reloaded record does not make one task write a whole load.
WRITE_SPREAD = 8


def _bucket(n_buckets: int):
    return F.pmod(F.xxhash64("record_id"), F.lit(n_buckets)).cast("int")


def merge_loads(spark: SparkSession, loads: DataFrame, target: str, load_id: str,
                n_buckets: int = DEFAULT_BUCKETS) -> None:
    """Upserts the rows of one load into the table at ``target``, keyed by ``record_id``."""
    staged = loads.withColumn("bucket", _bucket(n_buckets)).withColumn("load", F.lit(str(load_id)))
    # Up to WRITE_SPREAD writers per bucket, but no more than the load's partitions can keep busy.
    writers = max(1, min(WRITE_SPREAD, loads.rdd.getNumPartitions() // n_buckets))
    spread = F.pmod(F.xxhash64("ingested_at", "record_json"), F.lit(writers))
    (staged.repartition("bucket", spread).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
           .partitionBy("bucket", "load").parquet(f"{target}/loads"))
    history = spark.read.parquet(f"{target}/loads")
    touched = history.where(F.col("load") == str(load_id)).select("bucket").distinct()
    # The few touched bucket ids become a partition filter on the history scan.
    affected = history.join(F.broadcast(touched), "bucket", "left_semi").drop("load")
    refreshed = current_records(affected.drop("bucket"), with_load_stats=True).withColumn("bucket", _bucket(n_buckets))
    # One row per record here, so grouping the write by bucket cannot be skewed by a hot record.
    (refreshed.repartition("bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("bucket").parquet(f"{target}/current"))


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The current-records table at ``target``."""
    return spark.read.parquet(f"{target}/current").drop("bucket")
