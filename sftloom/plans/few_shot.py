"""Few-shot prompts: a baseline that shows the base model similar solved examples before each question."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.functions.templates import format_inst, format_prompt
from sftloom.operators.ordering import assign_split
from sftloom.operators.records import drop_incomplete
from sftloom.operators.similar_sets import most_similar_sets, word_set
from sftloom.plans.prepare import current_qa
from sftloom.sources.storage import job_dir


def few_shot_eval_prompts(spark: SparkSession, tables_dir: str, k: int = 3, test_size: float = 0.1, seed=42, out_dir: str | None = None) -> DataFrame:
    """Each held-out question's prompt after the ``k`` train examples whose questions share most of their words with it.

    Train examples with the same words count once. Those with exactly the words of the question would give the answer
    away and are left out.
    """
    out_dir = out_dir or job_dir(spark, "few_shot_eval_prompts")
    split = drop_incomplete(assign_split(current_qa(spark, tables_dir), ["record_id"], test_size, seed))
    split.select("record_id", "split", "question", "response", word_set("question").alias("words")).write.mode("overwrite").parquet(f"{out_dir}/examples")
    records = spark.read.parquet(f"{out_dir}/examples")
    train, held_out = (records.where(F.col("split") == s) for s in ("train", "eval"))
    distinct = train.groupBy("words").agg(F.min("record_id").alias("id"))
    found = most_similar_sets(held_out.select(F.col("record_id").alias("id"), "words"), distinct, k)
    texts = train.select(F.col("record_id").alias("match"), format_inst(F.col("question"), F.col("response")).alias("text"))
    shown = found.join(texts, "match").groupBy("id").agg(F.array_sort(F.collect_list(F.struct("rank", "match", "similarity", "text"))).alias("e"))
    prompts = held_out.join(shown, F.col("record_id") == F.col("id"), "left")
    before = F.array_join(F.transform("e.text", lambda t: F.concat(t, F.lit("\n"))), "")
    return prompts.select(
        "record_id", F.coalesce("e.match", F.array().cast("array<bigint>")).alias("example_ids"),
        F.coalesce("e.similarity", F.array().cast("array<double>")).alias("similarities"),
        F.concat(F.coalesce(before, F.lit("")), format_prompt(F.col("question"))).alias("prompt"))
