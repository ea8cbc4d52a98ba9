"""Datasets whose splits are replaced together.

Each version is written into a folder of its own. Only when all its splits are complete does a small manifest name
them, put in place by a rename. Readers follow the newest manifest, so they see all splits of one version, also while
the next one is written or after its writer stopped halfway.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from sftloom.sources.json_files import read_jsonl_splits, write_jsonl_splits
from sftloom.sources.tables import is_folder


def committed_versions(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """Paths by split of every complete version, oldest name first."""
    if not is_folder(spark, f"{root}/manifests"):
        return {}
    # One line for each version.
    lines = spark.read.text(f"{root}/manifests", pathGlobFilter="*.json").collect()
    found = {m["version"]: m["splits"] for m in (json.loads(r.value) for r in lines)}
    return dict(sorted(found.items()))


def commit_version(spark: SparkSession, root: str, version: str, splits: Mapping[str, str]) -> None:
    """Makes a version visible; one that is committed already is left as it is."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(f"{root}/manifests/{version}.json")
    written = jvm.org.apache.hadoop.fs.Path(f"{root}/manifests/{uuid.uuid4().hex}.part")
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(target):
        return
    out = fs.create(written, False)
    out.write(bytearray(json.dumps({"version": version, "splits": dict(splits)}).encode()))
    out.close()
    if not fs.rename(written, target):
        raise OSError(f"could not commit version {version} under {root}")


def write_version(df: DataFrame, root: str, version: str, names: Mapping[str, str] | None = None) -> dict[str, str]:
    """Writes the splits of ``df`` as JSON Lines datasets and then commits them together. Versions are never changed once committed.

    Names of versions sort by age. Returns the path of each split.
    """
    spark = df.sparkSession
    done = committed_versions(spark, root)
    if version not in done:
        done[version] = write_jsonl_splits(df, f"{root}/versions/{version}", names)
        commit_version(spark, root, version, done[version])
    return done[version]


def read_version(spark: SparkSession, root: str, version: str | None = None) -> DataFrame:
    """``text, split`` of one version, by default the newest complete one."""
    done = committed_versions(spark, root)
    if not done:
        raise FileNotFoundError(f"no complete version under {root}")
    return read_jsonl_splits(spark, done[version or max(done)], "text string")
