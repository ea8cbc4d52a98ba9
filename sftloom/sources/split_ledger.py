"""A ledger of which split each record first got, so that growing datasets never move a record.

Each load adds its new ids under ``load=<id>``; ids that another load holds keep their entry. A load that stopped is
run again under its own id and replaces what it left. Finish it before the next one starts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sftloom.operators.ordering import assign_split
from sftloom.sources.tables import is_folder


def read_splits(spark: SparkSession, ledger: str, ids: StructType) -> DataFrame:
    """``<ids>, split, load`` of every record in the ledger; no rows before the first load."""
    schema = StructType([*ids.fields, StructField("split", StringType()), StructField("load", StringType())])
    return spark.read.schema(schema).parquet(ledger) if is_folder(spark, ledger) else spark.createDataFrame([], schema)


def add_to_splits(records: DataFrame, ledger: str, load_id: str, id_cols: Sequence[str] = ("record_id",), test_size: float = 0.1, seed=42) -> DataFrame:
    """Splits the records that the ledger lacks among themselves, in exact size, and returns the whole ledger."""
    spark = records.sparkSession
    ids = records.select(*id_cols).distinct()
    known = read_splits(spark, ledger, ids.schema).where(F.col("load") != load_id)
    path = f"{ledger}/load={load_id}"
    # The new ids are written before they are counted, so that the join runs once.
    staged = f"{ledger}-new/{load_id}"
    ids.join(known, list(id_cols), "left_anti").write.mode("overwrite").parquet(staged)
    assign_split(spark.read.parquet(staged), id_cols, test_size, seed, check=False).write.mode("overwrite").parquet(path)
    return read_splits(spark, ledger, ids.schema)
