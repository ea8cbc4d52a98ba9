"""Jobs over inference requests and the outputs models write back."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.functions import arrays as A
from sftloom.operators import inference as I
from sftloom.operators.tokenizer import TokenizerSpec, default_tokenizer_spec
from sftloom.operators.tokens import decode_with_vocab
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import exists, read_table


def _t(spark, tables_dir, name):
    return read_table(spark, tables_dir, name)


def inference_requests_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instruction prompts of the requests with a question, settings resolved to their defaults."""
    return I.prepared_requests(_t(spark, tables_dir, "prompts"))


def decode_generations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request, its final successful output's new ids decoded with the vocabulary."""
    final = I.with_new_ids(I.final_generations(_t(spark, tables_dir, "generations"), _t(spark, tables_dir, "prompts")))
    decoded = decode_with_vocab(final, _t(spark, tables_dir, "vocab"), "new_ids", "answer")
    return decoded.select("request_id", "attempt", "model_tag", F.size("new_ids").cast("int").alias("n_new_tokens"),
                          "answer")


def strip_prompt_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newly generated ids of every output, the padded prompt removed."""
    g = _t(spark, tables_dir, "generations").where(F.col("output_ids").isNotNull())
    new = A.strip_prompt("output_ids", F.col("prompt_len"))
    return g.select("request_id", "attempt", "prompt_len", new.alias("new_ids"), F.size(new).cast("int").alias("n_new"))


def generation_length_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per adapter: answer lengths, answers ending in end-of-sequence and answers that hit the limit."""
    prompts = _t(spark, tables_dir, "prompts")
    return I.generation_length_stats(I.final_generations(_t(spark, tables_dir, "generations"), prompts), prompts)


def inference_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per adapter: approximate latency quantiles from submission to final answer."""
    prompts = _t(spark, tables_dir, "prompts")
    return I.latency_quantiles(I.final_generations(_t(spark, tables_dir, "generations"), prompts), prompts)


def request_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per request: rows, attempts, final attempt and status, and whether it was answered."""
    return I.request_outcomes(_t(spark, tables_dir, "prompts"), _t(spark, tables_dir, "generations"))


def orphan_generations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Outputs pointing to no request, summarised per request id; orphan rows are quarantined apart from matched ones."""
    out_dir = out_dir or job_dir(spark, "orphan_generations")
    orphans, matched = I.orphan_generations(_t(spark, tables_dir, "generations"), _t(spark, tables_dir, "prompts"))
    orphans.write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    matched.write.mode("overwrite").parquet(f"{out_dir}/matched")
    return I.orphan_summary(spark.read.parquet(f"{out_dir}/quarantine"))


def prompt_truncation_check(spark: SparkSession, tables_dir: str, tokenizer: TokenizerSpec | None = None,
                            max_length: int = 1024) -> DataFrame:
    """Prompts whose token count exceeds ``max_length``, so truncation cuts their closing instruction marker."""
    spec = tokenizer or default_tokenizer_spec()
    counted = I.prompt_token_counts(I.prepared_requests(_t(spark, tables_dir, "prompts")), spec, max_length)
    return counted.where(F.col("n_cut_tokens") > 0).select("request_id", "n_prompt_tokens", "n_cut_tokens")


def batch_generate_answers(spark: SparkSession, tables_dir: str, model_factory: Callable[[], object], tokenizer: TokenizerSpec | None = None,
                           batch_size: int = 8, answers_dir: str | None = None, parts: int = 1, profile: ResourceProfile | None = None) -> DataFrame:
    """Answers every request with the given model and its per-request settings.

    Answers are kept in ``answers_dir``. The requests are answered in ``parts``, each kept as soon as it is done; a run
    that stopped, or one with new requests, answers only those that have no answer there. Use one folder for each model.
    ``profile`` asks for resources for the generating stage alone, such as one GPU a task.
    """
    spec = tokenizer or default_tokenizer_spec()
    answers_dir = answers_dir or f"{job_dir(spark, 'batch_generate_answers')}/answers"
    prompts = _t(spark, tables_dir, "prompts")
    requests = prompts.select("request_id", "question", "do_sample", *[F.coalesce(c, F.lit(v)).alias(c) for c, v in I.DEFAULTS.items()])
    for part in range(parts):
        open_ones = requests.where(F.pmod(F.xxhash64("request_id"), F.lit(parts)) == part)
        if exists(spark, answers_dir):
            # With its schema given, the folder of a run that stopped before its first answer reads as empty.
            answered = spark.read.schema(open_ones.select("request_id").schema).parquet(f"{answers_dir}/*")
            open_ones = open_ones.join(answered, "request_id", "left_anti")
        answers = I.generate_answers(open_ones, ["request_id"], "question", spec, model_factory, batch_size=batch_size,
                                     partitions=spark.sparkContext.defaultParallelism, profile=profile)
        answers.write.parquet(f"{answers_dir}/{uuid.uuid4().hex}")
    return spark.read.parquet(f"{answers_dir}/*")


def resume_generation_run(spark: SparkSession, tables_dir: str, model: str = "sft-adapter-b", batch_size: int = 16) -> DataFrame:
    """The requests that a model has not answered yet, in batches that agree in all settings, as one model call takes them."""
    requests = I.open_requests(_t(spark, tables_dir, "prompts"), _t(spark, tables_dir, "generations"), model)
    return I.batch_by_settings(requests, batch_size).select(
        "request_id", "attempt", "prompt", "max_new_tokens", "temperature", "top_p", "top_k", "do_sample", "batch_id", "slot")


# Reference SQL (DuckDB) for the queries above.
PREPARED_REQUESTS_SQL = """SELECT request_id, '<s>[INST] ' || question || ' [/INST]' AS prompt,
       coalesce(max_new_tokens, 200)::INT AS max_new_tokens, coalesce(temperature, 0.7) AS temperature,
       coalesce(top_p, 0.9) AS top_p, coalesce(top_k, 50)::INT AS top_k, do_sample
FROM prompts WHERE question IS NOT NULL"""

_FINAL = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
             ORDER BY attempt DESC, finished_at DESC, output_ids DESC) AS rn
           FROM generations WHERE status = 'ok' AND output_ids IS NOT NULL
             AND request_id IN (SELECT request_id FROM prompts)) WHERE rn = 1)"""

STRIP_PROMPT_SQL = """SELECT request_id, attempt, prompt_len, output_ids[prompt_len + 1:] AS new_ids,
       len(output_ids[prompt_len + 1:])::INT AS n_new FROM generations WHERE output_ids IS NOT NULL"""

GENERATION_LENGTH_SQL = f"""WITH f AS (SELECT g.model_tag, g.output_ids[g.prompt_len + 1:] AS n, coalesce(p.max_new_tokens, 200) AS cap
           FROM {_FINAL} g JOIN prompts p USING (request_id)),
a AS (SELECT model_tag, n, cap, list_position(n, 2) AS eos_at FROM f),
b AS (SELECT *, CASE WHEN eos_at IS NOT NULL AND eos_at > 0 THEN eos_at - 1 ELSE len(n) END AS alen,
             coalesce(eos_at > 0, false) AS ended FROM a)
SELECT model_tag, count(*)::BIGINT AS n_requests, avg(alen) AS mean_answer_len, max(alen)::INT AS max_answer_len,
       count_if(ended)::BIGINT AS n_ended, count_if(NOT ended AND len(n) >= cap)::BIGINT AS n_hit_cap
FROM b GROUP BY model_tag"""

REQUEST_OUTCOMES_SQL = """WITH g AS (SELECT request_id, count(*) AS n_rows, count(DISTINCT attempt) AS n_attempts, max(attempt) AS fa,
                  bool_or(status = 'ok' AND output_ids IS NOT NULL) AS answered FROM generations GROUP BY request_id),
s AS (SELECT g2.request_id, max(CASE status WHEN 'ok' THEN 3 WHEN 'timeout' THEN 2 WHEN 'error' THEN 1 END) AS r
      FROM generations g2 JOIN g ON g.request_id = g2.request_id AND g2.attempt = g.fa GROUP BY g2.request_id)
SELECT p.request_id, coalesce(g.n_rows, 0)::BIGINT AS n_rows, coalesce(g.n_attempts, 0)::BIGINT AS n_attempts,
       g.fa AS final_attempt, CASE s.r WHEN 3 THEN 'ok' WHEN 2 THEN 'timeout' WHEN 1 THEN 'error' END AS final_status,
       coalesce(g.answered, false) AS answered
FROM prompts p LEFT JOIN g USING (request_id) LEFT JOIN s USING (request_id)"""

ORPHAN_GENERATIONS_SQL = """SELECT request_id, count(*)::BIGINT AS n_rows, count_if(status = 'ok')::BIGINT AS n_ok,
       max(finished_at) AS last_finished_at
FROM generations WHERE request_id NOT IN (SELECT request_id FROM prompts) GROUP BY request_id"""

DECODE_GENERATIONS_SQL = """WITH f AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
             ORDER BY attempt DESC, finished_at DESC, output_ids DESC) AS rn FROM generations
           WHERE status = 'ok' AND output_ids IS NOT NULL AND request_id IN (SELECT request_id FROM prompts)) WHERE rn = 1),
n AS (SELECT request_id, attempt, model_tag, output_ids[prompt_len + 1:] AS new_ids FROM f),
e AS (SELECT request_id, unnest(new_ids) AS id, unnest(range(len(new_ids))) AS pos FROM n WHERE len(new_ids) > 0),
g AS (SELECT e.request_id, CASE WHEN bool_or(v.token_id IS NULL) THEN NULL
             ELSE coalesce(string_agg(CASE WHEN NOT v.is_special THEN v.piece END, '' ORDER BY e.pos), '') END AS answer
      FROM e LEFT JOIN vocab v ON v.token_id = e.id GROUP BY e.request_id)
SELECT n.request_id, n.attempt, n.model_tag, len(n.new_ids)::INT AS n_new_tokens,
       CASE WHEN len(n.new_ids) = 0 THEN '' ELSE g.answer END AS answer
FROM n LEFT JOIN g USING (request_id)"""
