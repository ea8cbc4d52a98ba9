"""Access to the Parquet tables a job reads: one ``<name>.parquet`` per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in the tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch read of one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything stands at ``path``, on any Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder stands at ``path``, on any Hadoop file system."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return exists(spark, path) and p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded read of one table; every new file is a new input.

    When ``<name>.parquet`` is a folder, new files in it are picked up. When it is
    a single file, the tables folder is watched for ``<name>.parquet`` and files
    named ``<name>-*.parquet``, since the file source needs a folder.
    """
    path = table_path(tables_dir, name)
    if is_folder(spark, path):
        reader = spark.readStream.schema(spark.read.parquet(path).schema)
        target = path
    else:
        files = f"{{{name}.parquet,{name}-*.parquet}}"
        schema = spark.read.parquet(f"{tables_dir.rstrip('/')}/{files}").schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
        target = tables_dir
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(target)
