"""Jobs that build on the prepared dataset: held-out answers, token datasets and later loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.functions.templates import format_inst
from sftloom.operators.answer_scores import newest_answers, rouge
from sftloom.operators.latest import current_records
from sftloom.operators.ordering import assign_split
from sftloom.operators.records import drop_incomplete
from sftloom.plans.prepare import current_qa, eval_prompt_set
from sftloom.plans.sql_common import CURRENT_RECORDS_CTE, SPLIT_CTE
from sftloom.sources.json_files import write_jsonl_splits
from sftloom.sources.split_ledger import add_to_splits
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import exists, read_table


def eval_generation_pairs(spark: SparkSession, tables_dir: str, model: str = "sft-adapter-a", baseline: str = "base") -> DataFrame:
    """Each held-out prompt with its reference answer and the answers of a model and its baseline, null where none."""
    answers = newest_answers(read_table(spark, tables_dir, "record_outputs").where(F.col("model_tag").isin(model, baseline)))
    out = eval_prompt_set(spark, tables_dir)
    for tag, name in ((model, "answer"), (baseline, "base_answer")):
        out = out.join(answers.where(F.col("model_tag") == tag).select("record_id", F.col("answer").alias(name)), "record_id", "left")
    return out


def score_eval_answers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """ROUGE scores of every model's answers to held-out prompts; ``means/`` holds the mean scores per model."""
    out_dir = out_dir or job_dir(spark, "score_eval_answers")
    references = eval_prompt_set(spark, tables_dir).select("record_id", "reference")
    answered = newest_answers(read_table(spark, tables_dir, "record_outputs")).join(references, "record_id")
    answered.select("record_id", "model_tag", rouge("answer", "reference").alias("s")).select("record_id", "model_tag", "s.*").write.mode(
        "overwrite").parquet(f"{out_dir}/scores")
    scores = spark.read.parquet(f"{out_dir}/scores")
    means = scores.groupBy("model_tag").agg(F.count(F.lit(1)).alias("n_answers"), *(F.avg(c).alias(c) for c in ("rouge1", "rouge2", "rouge_l")))
    means.write.mode("overwrite").parquet(f"{out_dir}/means")
    return scores


def build_token_datasets(spark: SparkSession, tables_dir: str, tokenizer: str = "bpe8k-a", out_dir: str | None = None) -> DataFrame:
    """The prepared examples with their newest encodings, and whether each is ready, outdated or missing.

    Written under ``out_dir``: the ready ones as ``train/`` and ``eval/``, and ``to_encode/``, the list of the others.
    """
    out_dir = out_dir or job_dir(spark, "build_token_datasets")
    examples = drop_incomplete(assign_split(current_qa(spark, tables_dir), ["record_id"])).select("record_id", "split", "ingested_at")
    encoded = read_table(spark, tables_dir, "token_seqs").where((F.col("tokenizer") == tokenizer) & (F.size("input_ids") > 0))
    newest = encoded.groupBy("record_id").agg(F.max(F.struct("created_at", "seq_id")).alias("s")).select("record_id", "s.*")
    status = (F.when(F.col("seq_id").isNull(), "missing").when(F.col("created_at") < F.col("ingested_at"), "outdated").otherwise("ready"))
    # Only keys are ranked; the ids of the chosen sequences join last.
    chosen = examples.join(newest, "record_id", "left").withColumn("status", status)
    rows = chosen.join(encoded.select("seq_id", "input_ids"), "seq_id", "left").select("record_id", "split", "seq_id", "input_ids", "status")
    rows.write.mode("overwrite").parquet(f"{out_dir}/examples")
    rows = spark.read.parquet(f"{out_dir}/examples")
    for split in ("train", "eval"):
        ready = rows.where((F.col("status") == "ready") & (F.col("split") == split))
        ready.select("record_id", "seq_id", "input_ids").write.mode("overwrite").parquet(f"{out_dir}/{split}")
    rows.where(F.col("status") != "ready").select("record_id", "split", "status").write.mode("overwrite").parquet(f"{out_dir}/to_encode")
    return rows


def extend_prepared_dataset(spark: SparkSession, tables_dir: str, cutoff: str = "2026-04-01T00:00:00Z", test_size: float = 0.1,
                            seed=42, out_dir: str | None = None, ledger: str | None = None, load_id: str = "extension") -> DataFrame:
    """The prepared dataset with later loads, every record that had a split keeping it.

    The split of each record stands in ``ledger``. Pass the same one, with a ``load_id`` of its own, to each further
    extension. A new ledger first gets the records loaded by ``cutoff``, as the preparation splits them. Records that
    it lacks are split among themselves. ``train.jsonl`` and ``eval.jsonl`` are written anew.
    """
    out_dir = out_dir or job_dir(spark, "extend_prepared_dataset")
    ledger = ledger or f"{out_dir}/splits"
    current = current_records(read_table(spark, tables_dir, "qa_records"), with_load_stats=True, columns=["question", "response"])
    (current.select("record_id", "question", "response", (F.col("first_ingested_at") > F.lit(cutoff).cast("timestamp")).alias("is_new"))
     .write.mode("overwrite").parquet(f"{out_dir}/records"))
    records = spark.read.parquet(f"{out_dir}/records")
    if not exists(spark, f"{ledger}/load=prepared/_SUCCESS"):
        add_to_splits(records.where("not is_new"), ledger, "prepared", test_size=test_size, seed=seed)
    splits = add_to_splits(records, ledger, load_id, test_size=test_size, seed=seed)
    split = records.join(splits.select("record_id", "split"), "record_id")
    if not split.where("split = 'train'").head(1):
        raise ValueError("train split would be empty")
    examples = drop_incomplete(split).select("record_id", "split", "is_new", format_inst(F.col("question"), F.col("response")).alias("text"))
    write_jsonl_splits(examples, out_dir)
    return examples


# Reference SQL (DuckDB) for the queries above.
EVAL_GENERATION_PAIRS_SQL = "WITH " + SPLIT_CTE + """,
a AS (SELECT *, row_number() OVER (PARTITION BY record_id, model_tag ORDER BY attempt DESC, finished_at DESC, output_text DESC) AS rn
      FROM record_outputs WHERE status = 'ok' AND output_text IS NOT NULL)
SELECT s.record_id, '<s>[INST] ' || question || ' [/INST]' AS prompt, response AS reference,
       m.output_text AS answer, b.output_text AS base_answer
FROM split s LEFT JOIN a m ON m.record_id = s.record_id AND m.rn = 1 AND m.model_tag = 'sft-adapter-a'
LEFT JOIN a b ON b.record_id = s.record_id AND b.rn = 1 AND b.model_tag = 'base'
WHERE s.split = 'eval' AND question IS NOT NULL AND response IS NOT NULL"""

TOKEN_DATASETS_SQL = "WITH " + SPLIT_CTE + """,
t AS (SELECT *, row_number() OVER (PARTITION BY record_id ORDER BY created_at DESC, seq_id DESC) AS rn
      FROM token_seqs WHERE tokenizer = 'bpe8k-a' AND len(input_ids) > 0)
SELECT s.record_id, s.split, t.seq_id, t.input_ids,
       CASE WHEN t.seq_id IS NULL THEN 'missing' WHEN t.created_at < s.ingested_at THEN 'outdated' ELSE 'ready' END AS status
FROM split s LEFT JOIN t ON t.record_id = s.record_id AND t.rn = 1
WHERE question IS NOT NULL AND response IS NOT NULL"""

EXTENDED_DATASET_SQL = "WITH " + CURRENT_RECORDS_CTE + """,
f AS (SELECT record_id, min(ingested_at) > TIMESTAMPTZ '2026-04-01 00:00:00+00' AS is_new FROM qa_records GROUP BY record_id),
r AS (SELECT *, count(*) OVER (PARTITION BY is_new) AS n,
             row_number() OVER (PARTITION BY is_new ORDER BY md5('42:' || record_id::VARCHAR), record_id) AS i FROM f)
SELECT r.record_id, CASE WHEN i <= ceil(0.1::DOUBLE * n) THEN 'eval' ELSE 'train' END AS split, is_new,
       '<s>[INST] ' || question || ' [/INST] ' || response || ' </s>' AS text
FROM r JOIN cur ON cur.record_id = r.record_id WHERE question IS NOT NULL AND response IS NOT NULL"""
