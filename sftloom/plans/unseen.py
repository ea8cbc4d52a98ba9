"""Datasets whose test examples were never seen in training, not even under another id."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.functions.templates import format_inst
from sftloom.operators.components import connect
from sftloom.operators.ordering import rank_by_seeded_hash
from sftloom.plans.prepare import current_qa
from sftloom.sources.json_files import write_jsonl_splits
from sftloom.sources.storage import job_dir

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def comparable(text: str) -> Column:
    """A text without regard to ASCII case and the amount of white space; null if nothing else is left."""
    plain = F.trim(F.regexp_replace(F.translate(text, UPPER, LOWER), "[ \t\r\n]+", " "))
    return F.when(plain != "", plain)


def group_records(records: DataFrame) -> DataFrame:
    """``record_id, group_id``: records with equal questions or equal responses, directly or through others, are one group.

    Each record is linked to the first one with its text, so a text that very many share gives one link for each.
    """
    keys = F.array(*[F.struct(F.lit(c).alias("field"), F.sha2(comparable(c), 256).alias("hash")) for c in ("question", "response")])
    held = records.select("record_id", F.inline(keys)).where(F.col("hash").isNotNull())
    first = held.groupBy("field", "hash").agg(F.min("record_id").alias("b"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = connect(held.join(first, ["field", "hash"]).select(F.col("record_id").alias("a"), "b"))
    return records.select("record_id").join(found, F.col("record_id") == F.col("id"), "left").select("record_id", F.coalesce("root", "record_id").alias("group_id"))


def share_out(counts: dict[int, int], limits: list[int], share: float) -> list[dict[int, int]]:
    """How many groups of each size every held-out split takes, given the number of groups of each size.

    Each split first takes its share of every size, so that it resembles the whole. Then it is filled up, large groups
    first, until no group that is left would fit.
    """
    left = dict(counts)
    taken = [{size: int(share * n) for size, n in counts.items()} for _ in limits]
    for split in taken:
        for size, n in split.items():
            left[size] -= n
    for split, limit in zip(taken, limits):
        room = limit - sum(size * n for size, n in split.items())
        for size in sorted(left, reverse=True):
            more = min(left[size], room // size)
            split[size], left[size], room = split[size] + more, left[size] - more, room - more * size
    return taken


def split_groups(groups: DataFrame, shares: dict[str, float], seed=42) -> DataFrame:
    """``record_id, group_id, split``: whole groups dealt to held-out splits of at most their share, the rest to 'train'."""
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("size"))
    # Few sizes can differ: those of n records add up to n at most, which allows some sqrt(2n) of them.
    counts = {r["size"]: r["count"] for r in sizes.groupBy("size").count().collect()}
    n = sum(size * count for size, count in counts.items())
    taken = share_out(counts, [math.ceil(share * n) for share in shares.values()], min(shares.values()))
    if sum(size * t[size] for t in taken for size in t) >= n:
        raise ValueError(f"train split would be empty: {n} records")
    ends, bounds = dict.fromkeys(counts, 0), []
    for split, t in zip(shares, taken):
        ends = {size: end + t[size] for size, end in ends.items()}
        bounds += [(size, split, end) for size, end in ends.items()]
    limits = groups.sparkSession.createDataFrame(bounds, "size long, name string, end long").groupBy("size").agg(
        F.array_sort(F.collect_list(F.struct("end", "name"))).alias("ends"))
    ranked = rank_by_seeded_hash(sizes, ["group_id"], seed, ["size"], few_groups=False).join(limits, "size")
    split = F.coalesce(F.get(F.filter("ends", lambda e: F.col("rank") <= e["end"]), F.lit(0))["name"], F.lit("train"))
    return groups.join(ranked.select("group_id", split.alias("split")), "group_id").select("record_id", "group_id", "split")


def prepare_unseen_test_set(spark: SparkSession, tables_dir: str, share: float = 0.1, seed=42, out_dir: str | None = None) -> DataFrame:
    """Train, eval and test examples that share no question or answer; written as ``train.jsonl``, ``eval.jsonl`` and ``test.jsonl``.

    Eval and test each hold at most ``share`` of the records, rounded up, and nothing left in train would still fit.
    """
    out_dir = out_dir or job_dir(spark, "prepare_unseen_test_set")
    text = format_inst(F.col("question"), F.col("response")).alias("text")
    current_qa(spark, tables_dir).select("record_id", "question", "response", text).write.mode("overwrite").parquet(f"{out_dir}/records")
    records = spark.read.parquet(f"{out_dir}/records")
    group_records(records).write.mode("overwrite").parquet(f"{out_dir}/groups")
    split = split_groups(spark.read.parquet(f"{out_dir}/groups"), {"eval": share, "test": share}, seed)
    split.join(records.select("record_id", "text"), "record_id").write.mode("overwrite").parquet(f"{out_dir}/examples")
    examples = spark.read.parquet(f"{out_dir}/examples").select("record_id", "group_id", "split", "text")
    write_jsonl_splits(examples.where(F.col("text").isNotNull()), out_dir, {s: f"{s}.jsonl" for s in ("train", "eval", "test")})
    return examples
