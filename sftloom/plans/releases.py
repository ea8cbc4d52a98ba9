"""Monthly releases of the prepared dataset, each stored as its changes to the one before."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.functions.templates import format_inst
from sftloom.operators.latest import latest_per_key
from sftloom.sources.split_ledger import add_to_splits
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table
from sftloom.sources.versions import committed_versions, write_version

CHANGES = "record_id long, split string, action string, text string, release date"


def utc_month(instant: str) -> Column:
    """First day of the calendar month (UTC) of a timestamp, whatever the session's time zone."""
    days = F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int")
    return F.trunc(F.date_add(F.lit(datetime.date(1970, 1, 1)), days), "month")


def examples_at(changes: DataFrame) -> DataFrame:
    """The dataset that the changes up to a release add up to: ``record_id, split, text``."""
    return latest_per_key(changes, ["record_id"], ["release"]).where(F.col("text").isNotNull()).select("record_id", "split", "text")


def publish_release(loads: DataFrame, store: str, release: datetime.date, test_size: float = 0.1, seed=42) -> None:
    """Publishes one release from the rows loaded in its month, on top of the releases in ``store``.

    ``changes/`` gets the examples added, changed and removed; ``versions.read_version`` gives the whole train and eval
    datasets. Records that were never loaded before are split among themselves, the others keep their split.
    """
    spark = loads.sparkSession
    text = format_inst(F.col("question"), F.col("response")).alias("text")
    loaded = latest_per_key(loads.select("record_id", "ingested_at", "record_json", text), ["record_id"], ["ingested_at", "record_json"])
    splits = add_to_splits(loaded, f"{store}/splits", release.isoformat(), test_size=test_size, seed=seed)
    earlier = [f"{store}/changes/{name}" for name in committed_versions(spark, store) if name < release.isoformat()]
    history = spark.read.parquet(*earlier) if earlier else spark.createDataFrame([], CHANGES)
    before = examples_at(history.join(loaded.select("record_id"), "record_id", "left_semi")).select("record_id", F.col("text").alias("before"))
    found = loaded.select("record_id", "text").join(before, "record_id", "left").where(~F.col("text").eqNullSafe(F.col("before")))
    action = F.when(F.col("before").isNull(), "add").when(F.col("text").isNull(), "remove").otherwise("change")
    changes = found.join(splits.select("record_id", "split"), "record_id").select(
        "record_id", "split", action.alias("action"), "text", F.lit(release).alias("release"))
    path = f"{store}/changes/{release.isoformat()}"
    changes.write.mode("overwrite").parquet(path)
    write_version(examples_at(spark.read.parquet(*earlier, path)), store, release.isoformat())


def release_dataset_monthly(spark: SparkSession, tables_dir: str, store: str | None = None, test_size: float = 0.1, seed=42) -> DataFrame:
    """Publishes every month of record loads that has no release yet and returns the changes of all releases.

    Applied in order, the changes up to a release give its whole dataset. A run that stopped is simply run again.
    """
    store = store or job_dir(spark, "release_dataset_monthly")
    loads = read_table(spark, tables_dir, "qa_records").withColumn("release", utc_month("ingested_at"))
    done = committed_versions(spark, store)
    # One value for each calendar month.
    months = sorted(r.release for r in loads.select("release").distinct().collect())
    for month in months:
        if month.isoformat() not in done:
            publish_release(loads.where(F.col("release") == F.lit(month)), store, month, test_size, seed)
    changes = [f"{store}/changes/{month.isoformat()}" for month in months]
    out = spark.read.parquet(*changes) if changes else spark.createDataFrame([], CHANGES)
    return out.select("release", "record_id", "split", "action", "text")
