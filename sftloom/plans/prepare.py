"""Preparation of the supervised fine-tuning dataset from raw question/answer records.

Order matters and follows the original preparation: the exact seeded split runs
over all current records first, then incomplete records are dropped, then the
template is applied. Incomplete records therefore count toward the split size.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.functions.templates import format_human_assistant, format_inst, format_prompt
from sftloom.operators.latest import current_records
from sftloom.operators.ordering import assign_split, train_eval_split
from sftloom.operators.records import check_record_keys, drop_incomplete, is_complete, select_qa
from sftloom.sources.json_arrays import read_json_array
from sftloom.sources.json_files import describe_dataset, publish_splits, read_jsonl_splits, write_jsonl_splits
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table
from sftloom.plans.sql_common import SPLIT_CTE

log = logging.getLogger(__name__)

SPLITS = ("train", "eval")
REQUIRED_KEYS = ("Question", "Response")


def prepare_examples(records: DataFrame, id_cols: Sequence[str] = ("record_id",), question: str = "question",
                     answer: str = "response", test_size: float = 0.1, seed=42,
                     template: Callable[[Column, Column], Column] = format_inst) -> DataFrame:
    """Split, then keep complete records, then format: ``<id cols>, split, text``."""
    split = assign_split(records, id_cols, test_size, seed)
    kept = drop_incomplete(split, question, answer)
    return kept.select(*id_cols, "split", template(F.col(question), F.col(answer)).alias("text"))


def split_counts(split_records: DataFrame, question: str = "question", answer: str = "response") -> DataFrame:
    """Rows per split before and after the completeness filter; both splits are always present."""
    spark = split_records.sparkSession
    counted = split_records.groupBy("split").agg(F.count(F.lit(1)).alias("n_raw"),
                                                 F.count_if(is_complete(question, answer)).alias("n_kept"))
    names = spark.createDataFrame([(s,) for s in SPLITS], "split string")
    out = names.join(counted, "split", "left").select(
        "split", F.coalesce("n_raw", F.lit(0)).cast("long").alias("n_raw"),
        F.coalesce("n_kept", F.lit(0)).cast("long").alias("n_kept"))
    return out.withColumn("n_dropped", F.col("n_raw") - F.col("n_kept"))


def warn_missing_keys(records: DataFrame, required: Sequence[str] = REQUIRED_KEYS) -> DataFrame:
    """Logs a warning per required key that some records lack; never fails. Returns the key report."""
    report = check_record_keys(records, required)
    for row in report.where(F.col("required") & (F.col("n_missing") > 0)).collect():
        log.warning("required key %r is missing from %d of %d records", row["key"], row["n_missing"], row["n_records"])
    return report


def current_qa(spark: SparkSession, tables_dir: str, columns=("question", "response")) -> DataFrame:
    """Current records with the given columns."""
    return current_records(read_table(spark, tables_dir, "qa_records"), columns=columns)


def write_prepared(records: DataFrame, out_dir: str, id_cols: Sequence[str] = ("record_id",),
                   template: Callable[[Column, Column], Column] = format_inst, test_size: float = 0.1, seed=42,
                   required: Sequence[str] = REQUIRED_KEYS) -> dict:
    """Splits, checks, filters and formats ``records`` and writes the two datasets.

    ``records`` has the columns ``id_cols, question, response, record_keys``. Their
    split is written once as a table (cutting the lineage) and every later step
    reads it: the key warning, the split counts, the examples and both JSON Lines
    datasets. Outputs under ``out_dir``: ``split/``, ``split_counts/``,
    ``train.jsonl/``, ``eval.jsonl/``. Rerunning into the same folder replaces
    partial output and yields the same rows.
    """
    spark = records.sparkSession
    (assign_split(records, id_cols, test_size, seed).select(*id_cols, "split", "question", "response", "record_keys")
     .write.mode("overwrite").parquet(f"{out_dir}/split"))
    split = spark.read.parquet(f"{out_dir}/split")
    counts = split_counts(split).collect()
    for row in counts:
        log.info("split %s: %d raw, %d kept, %d dropped", row["split"], row["n_raw"], row["n_kept"], row["n_dropped"])
    counts_df = spark.createDataFrame(counts, "split string, n_raw bigint, n_kept bigint, n_dropped bigint")
    counts_df.write.mode("overwrite").parquet(f"{out_dir}/split_counts")
    warn_missing_keys(split, required)
    prepared = drop_incomplete(split).select(*id_cols, "split", template(F.col("question"), F.col("response")).alias("text"))
    paths = write_jsonl_splits(prepared, out_dir)
    return {"out_dir": out_dir, "prepared": prepared, "paths": paths, "split_counts": counts_df}


def run_preparation(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    template: Callable[[Column, Column], Column] = format_inst, test_size: float = 0.1,
                    seed=42, job: str = "prepare_sft_dataset") -> dict:
    """:func:`write_prepared` for the current records of the ``qa_records`` table."""
    current = current_records(read_table(spark, tables_dir, "qa_records"), columns=["question", "response", "record_keys"])
    return write_prepared(current, out_dir or job_dir(spark, job), template=template, test_size=test_size, seed=seed)


def prepare_source_files(spark: SparkSession, paths: str | Sequence[str], out_dir: str | None = None,
                         question_key: str = "Question", answer_key: str = "Response",
                         template: Callable[[Column, Column], Column] = format_inst, test_size: float = 0.1,
                         seed=42) -> DataFrame:
    """Train and eval examples straight from JSON-array files: ``src_file, idx, split, text``.

    A record is known by its file's name and its place in it, so names must differ between folders. Question and
    answer are the values under the two given keys; keys that records lack are logged as a warning.
    """
    raw = read_json_array(spark, paths, raw=True).withColumn("record_keys", F.json_object_keys("json"))
    records = select_qa(raw, question_key, answer_key, "json", ["src_file", "idx", "record_keys"]).withColumnRenamed("answer", "response")
    return write_prepared(records, out_dir or job_dir(spark, "prepare_source_files"), ("src_file", "idx"), template,
                          test_size, seed, (question_key, answer_key))["prepared"]


def check_source_file_keys(spark: SparkSession, paths: str | Sequence[str], question_key: str = "Question", answer_key: str = "Response",
                           out_dir: str | None = None) -> DataFrame:
    """The keys of each JSON-array file's first element, and how many elements lack the question and the answer key.

    A key that holds null is present. A warning names each file whose first element lacks a key; missing keys never
    fail the job. A file with an empty array has no row.
    """
    keys = F.array_distinct(F.json_object_keys("json"))
    elements = read_json_array(spark, paths, raw=True).select("src_file", "idx", keys.alias("keys"))
    report = elements.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_records"), F.min_by("keys", "idx").alias("first_keys"),
        F.count_if(~F.array_contains("keys", question_key)).alias("n_no_question"), F.count_if(~F.array_contains("keys", answer_key)).alias("n_no_answer"))
    path = f"{out_dir or job_dir(spark, 'check_source_file_keys')}/report"
    report.write.mode("overwrite").parquet(path)
    report = spark.read.parquet(path)
    lacking = F.array_except(F.array(F.lit(question_key), F.lit(answer_key)), "first_keys")
    for row in report.select("src_file", lacking.alias("lacking")).where(F.size("lacking") > 0).toLocalIterator():
        log.warning("the first element of %s lacks %s", row["src_file"], ", ".join(row["lacking"]))
    return report


def prepare_sft_dataset(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and eval examples in the instruction template, written as ``train.jsonl`` and ``eval.jsonl``."""
    return run_preparation(spark, tables_dir, out_dir)["prepared"]


def prepare_sft_dataset_human_assistant(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The same preparation with the Human/Assistant template; splits equal the instruction template's."""
    return run_preparation(spark, tables_dir, out_dir, template=format_human_assistant,
                           job="prepare_sft_dataset_human_assistant")["prepared"]


def train_eval_split_job(spark: SparkSession, tables_dir: str, test_size: float = 0.1, seed=42) -> DataFrame:
    """Each current record's ``shuffle_rank`` and split."""
    return train_eval_split(current_qa(spark, tables_dir).select("record_id"), ["record_id"], test_size, seed)


def split_counts_job(spark: SparkSession, tables_dir: str, test_size: float = 0.1, seed=42) -> DataFrame:
    """Records per split before and after the completeness filter."""
    current = current_qa(spark, tables_dir).select("record_id", "question", "response")
    return split_counts(assign_split(current, ["record_id"], test_size, seed))


def publish_prepared_splits(spark: SparkSession, tables_dir: str, dest_dir: str | None = None) -> DataFrame:
    """Prepares the datasets, then copies each split to its destination and reports a status row per split."""
    result = run_preparation(spark, tables_dir)
    dest_dir = dest_dir or f"{result['out_dir']}/published"
    routes = {s: (p, f"{dest_dir}/{s}.jsonl") for s, p in result["paths"].items()}
    return publish_splits(spark, routes)


def load_training_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reads the prepared JSON Lines datasets back with an inferred schema and reports features and sizes."""
    result = run_preparation(spark, tables_dir)
    loaded = read_jsonl_splits(spark, result["paths"])
    return describe_dataset(loaded, "split", splits=list(result["paths"]))


def eval_prompt_set(spark: SparkSession, tables_dir: str, test_size: float = 0.1, seed=42) -> DataFrame:
    """Inference prompts for the eval split's complete records, with the reference answers."""
    current = current_qa(spark, tables_dir).select("record_id", "question", "response")
    split = drop_incomplete(assign_split(current, ["record_id"], test_size, seed))
    return split.where(F.col("split") == "eval").select(
        "record_id", format_prompt(F.col("question")).alias("prompt"), F.col("response").alias("reference"))


def split_leakage_check(spark: SparkSession, tables_dir: str, test_size: float = 0.1, seed=42) -> DataFrame:
    """Question texts that occur among kept records of both splits, with their counts per split."""
    current = current_qa(spark, tables_dir).select("record_id", "question", "response")
    kept = drop_incomplete(assign_split(current, ["record_id"], test_size, seed))
    per_q = kept.groupBy("question").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                         F.count_if(F.col("split") == "eval").alias("n_eval"))
    return per_q.where((F.col("n_train") > 0) & (F.col("n_eval") > 0))


def duplicate_training_examples(spark: SparkSession, tables_dir: str, test_size: float = 0.1, seed=42) -> DataFrame:
    """Example texts that the prepared dataset holds more than once, with their counts per split.

    The preparation keeps equal texts under other ids; this report shows how
    often each repeated example would be trained on or evaluated.
    """
    current = current_qa(spark, tables_dir)
    kept = drop_incomplete(assign_split(current, ["record_id"], test_size, seed))
    examples = kept.select("record_id", "split", format_inst(F.col("question"), F.col("response")).alias("text"))
    per_text = examples.groupBy("text").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_if(F.col("split") == "train").alias("n_train"),
        F.count_if(F.col("split") == "eval").alias("n_eval"), F.min("record_id").alias("min_record_id"))
    return per_text.where(F.col("n_records") > 1)


# Reference SQL (DuckDB) for the queries above, over the raw record table.
PREPARED_EXAMPLES_SQL = "WITH " + SPLIT_CTE + """
SELECT record_id, split, '<s>[INST] ' || question || ' [/INST] ' || response || ' </s>' AS text
FROM split WHERE question IS NOT NULL AND response IS NOT NULL"""

HUMAN_ASSISTANT_EXAMPLES_SQL = "WITH " + SPLIT_CTE + """
SELECT record_id, split, '### Human: ' || question || chr(10) || '### Assistant: ' || response AS text
FROM split WHERE question IS NOT NULL AND response IS NOT NULL"""

TRAIN_EVAL_SPLIT_SQL = "WITH " + SPLIT_CTE + """
SELECT record_id, shuffle_rank, split FROM split"""

SPLIT_COUNTS_SQL = "WITH " + SPLIT_CTE + """
SELECT s.split, count(x.record_id)::BIGINT AS n_raw,
       count_if(x.question IS NOT NULL AND x.response IS NOT NULL)::BIGINT AS n_kept,
       (count(x.record_id) - count_if(x.question IS NOT NULL AND x.response IS NOT NULL))::BIGINT AS n_dropped
FROM (VALUES ('train'), ('eval')) s(split) LEFT JOIN split x ON x.split = s.split
GROUP BY s.split"""

EVAL_PROMPT_SET_SQL = "WITH " + SPLIT_CTE + """
SELECT record_id, '<s>[INST] ' || question || ' [/INST]' AS prompt, response AS reference
FROM split WHERE split = 'eval' AND question IS NOT NULL AND response IS NOT NULL"""

SPLIT_LEAKAGE_SQL = "WITH " + SPLIT_CTE + """
SELECT question, count_if(split = 'train')::BIGINT AS n_train, count_if(split = 'eval')::BIGINT AS n_eval
FROM split WHERE question IS NOT NULL AND response IS NOT NULL
GROUP BY question HAVING count_if(split = 'train') > 0 AND count_if(split = 'eval') > 0"""

DUPLICATE_EXAMPLES_SQL = "WITH " + SPLIT_CTE + """
SELECT '<s>[INST] ' || question || ' [/INST] ' || response || ' </s>' AS text, count(*)::BIGINT AS n_records,
       count_if(split = 'train')::BIGINT AS n_train, count_if(split = 'eval')::BIGINT AS n_eval, min(record_id) AS min_record_id
FROM split WHERE question IS NOT NULL AND response IS NOT NULL
GROUP BY 1 HAVING count(*) > 1"""

LOAD_TRAINING_SPLITS_SQL = "WITH " + SPLIT_CTE + """
SELECT s.split, 'text' AS "column", 'string' AS data_type, count(x.record_id)::BIGINT AS n_rows, 0::BIGINT AS n_null
FROM (VALUES ('train'), ('eval')) s(split)
LEFT JOIN (SELECT * FROM split WHERE question IS NOT NULL AND response IS NOT NULL) x ON x.split = s.split
GROUP BY s.split"""
