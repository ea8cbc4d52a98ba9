"""Inference requests, batch generation and the outputs models write back.

Generation runs with ``mapInPandas``: each task loads the tokenizer and the
user's model once, then answers its rows in fixed-size batches. Prompts are
padded on the left so new tokens follow the prompt directly. Each row's
sampling seed comes from the run seed and its id, so retries and other
partitionings give the same answers.
"""

from __future__ import annotations

import sys

import hashlib
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.resource import ResourceProfile
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, StringType, StructField, StructType

from sftloom.functions import arrays as A
from sftloom.functions.templates import INST_CLOSE, INST_OPEN, format_prompt
from sftloom.operators.latest import latest_per_key
from sftloom.operators.ordering import rank_by_seeded_hash
from sftloom.operators.tokenizer import TokenizerSpec, decode_ids, encode_groups, encode_texts

# UDF closures built here carry this module's code, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULTS = {"max_new_tokens": 200, "temperature": 0.7, "top_p": 0.9, "top_k": 50}
SETTINGS = [*DEFAULTS, "do_sample"]
EOS_ID = 2


def prepared_requests(prompts: DataFrame) -> DataFrame:
    """Instruction prompts for requests with a question, settings resolved to their defaults."""
    return prompts.where(F.col("question").isNotNull()).select(
        "request_id", format_prompt(F.col("question")).alias("prompt"),
        F.coalesce("max_new_tokens", F.lit(DEFAULTS["max_new_tokens"])).cast("int").alias("max_new_tokens"),
        F.coalesce("temperature", F.lit(DEFAULTS["temperature"])).cast("double").alias("temperature"),
        F.coalesce("top_p", F.lit(DEFAULTS["top_p"])).cast("double").alias("top_p"),
        F.coalesce("top_k", F.lit(DEFAULTS["top_k"])).cast("int").alias("top_k"),
        "do_sample")


def open_requests(prompts: DataFrame, generations: DataFrame, model_tag: str) -> DataFrame:
    """The prepared requests that a model has not answered yet, with the number of their next ``attempt``."""
    ok = (F.col("model_tag") == model_tag) & (F.col("status") == "ok") & F.col("output_ids").isNotNull()
    tried = generations.groupBy("request_id").agg(F.max("attempt").alias("last"), F.coalesce(F.max(ok), F.lit(False)).alias("answered"))
    requests = prepared_requests(prompts).join(tried, "request_id", "left").where(~F.coalesce("answered", F.lit(False)))
    return requests.withColumn("attempt", F.coalesce(F.col("last"), F.lit(0)).cast("long") + 1).drop("last", "answered")


def batch_by_settings(requests: DataFrame, batch_size: int, seed=42) -> DataFrame:
    """Adds ``batch_id`` and ``slot``: full batches of requests that agree in all settings, one short batch for each kind.

    Most requests share the default settings, so they are ranked within ranges of a hash. A batch is named after its
    smallest request.
    """
    ranked = rank_by_seeded_hash(requests.select("request_id", *SETTINGS), ["request_id"], seed, SETTINGS, few_groups=False)
    ranked = ranked.withColumn("at", F.col("rank") - 1).withColumn("batch", F.floor(F.col("at") / batch_size))
    named = ranked.withColumn("batch_id", F.min("request_id").over(Window.partitionBy(*SETTINGS, "batch")))
    return requests.join(named.select("request_id", "batch_id", (F.col("at") % batch_size).cast("int").alias("slot")), "request_id")


def final_generations(generations: DataFrame, prompts: DataFrame) -> DataFrame:
    """Per known request, its final successful output: highest attempt, then latest finish, then greatest ids."""
    ok = generations.where((F.col("status") == "ok") & F.col("output_ids").isNotNull())
    known = ok.join(prompts.select("request_id"), "request_id", "left_semi")
    return latest_per_key(known, ["request_id"], ["attempt", "finished_at", "output_ids"])


def with_new_ids(final: DataFrame) -> DataFrame:
    """Adds ``new_ids``: the output ids after the padded prompt."""
    return final.withColumn("new_ids", A.strip_prompt("output_ids", F.col("prompt_len")))


def generation_length_stats(final: DataFrame, prompts: DataFrame, eos_id: int = EOS_ID) -> DataFrame:
    """Per adapter: answer lengths, EOS-terminated answers and answers that hit the new-token limit."""
    g = with_new_ids(final).join(prompts.select("request_id", "max_new_tokens"), "request_id")
    ended = F.array_contains("new_ids", eos_id)
    cap = F.coalesce(F.col("max_new_tokens"), F.lit(DEFAULTS["max_new_tokens"]))
    alen = A.answer_length("new_ids", eos_id)
    return g.groupBy("model_tag").agg(
        F.count(F.lit(1)).alias("n_requests"), F.avg(alen).alias("mean_answer_len"),
        F.max(alen).alias("max_answer_len"), F.count_if(ended).alias("n_ended"),
        F.count_if(~ended & (F.size("new_ids") >= cap)).alias("n_hit_cap"))


def latency_quantiles(final: DataFrame, prompts: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99),
                      accuracy: int = 10000) -> DataFrame:
    """Per adapter: approximate quantiles of seconds from submission to the final successful answer."""
    g = final.join(prompts.select("request_id", "submitted_at"), "request_id")
    lat = (F.unix_micros("finished_at") - F.unix_micros("submitted_at")) / F.lit(1e6)
    agg = g.groupBy("model_tag").agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(lat, list(probs), accuracy).alias("_q"))
    return agg.select("model_tag", "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def _status_rank():
    """Precedence of statuses within one attempt: ok, then timeout, then error."""
    return F.when(F.col("status") == "ok", 3).when(F.col("status") == "timeout", 2).when(F.col("status") == "error", 1)


def request_outcomes(prompts: DataFrame, generations: DataFrame) -> DataFrame:
    """Per request: rows, attempts, the final attempt and its status, and whether an answer exists."""
    per = generations.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("attempt").alias("n_attempts"),
        F.max(F.struct(F.col("attempt"), _status_rank().alias("r"), F.col("status"))).alias("_final"),
        F.max((F.col("status") == "ok") & F.col("output_ids").isNotNull()).alias("_answered"))
    j = prompts.select("request_id").join(per, "request_id", "left")
    return j.select(
        "request_id", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_attempts", F.lit(0)).cast("long").alias("n_attempts"),
        F.col("_final.attempt").alias("final_attempt"), F.col("_final.status").alias("final_status"),
        F.coalesce("_answered", F.lit(False)).alias("answered"))


def orphan_generations(generations: DataFrame, prompts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Splits outputs into those pointing to no request and those that match one."""
    known = prompts.select("request_id")
    return (generations.join(known, "request_id", "left_anti"), generations.join(known, "request_id", "left_semi"))


def orphan_summary(orphans: DataFrame) -> DataFrame:
    """Per orphan request id: rows, successful rows and the latest finish time."""
    return orphans.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_if(F.col("status") == "ok").alias("n_ok"),
        F.max("finished_at").alias("last_finished_at"))


def prompt_token_counts(requests: DataFrame, spec: TokenizerSpec, max_length: int = 1024) -> DataFrame:
    """Token count of each prompt and how many the ``max_length`` cut would drop from its end.

    The prompt ends with the closing instruction marker, so any cut removes at
    least part of it.
    """
    @F.pandas_udf("int")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            for group in encode_groups(spec, s.tolist()):
                yield pd.Series([None if ids is None else len(ids) for ids in group], dtype="Int32")

    n = count(F.col("prompt"))
    return requests.withColumn("n_prompt_tokens", n).withColumn(
        "n_cut_tokens", F.greatest(F.col("n_prompt_tokens") - max_length, F.lit(0)))


def row_seed(seed: int, key) -> int:
    """A 63-bit sampling seed from the run seed and a row id."""
    return int.from_bytes(hashlib.md5(f"{seed}:{key}".encode()).digest()[:8], "big") & ((1 << 63) - 1)


GENERATION_FIELDS = [StructField("answer", StringType()), StructField("n_new_tokens", IntegerType()),
                     StructField("n_prompt_tokens", IntegerType()), StructField("was_truncated", BooleanType())]


def generate_answers(df: DataFrame, id_cols: Sequence[str], question_col: str, tokenizer: TokenizerSpec,
                     model_factory: Callable[[], object], max_length: int = 1024, batch_size: int = 8,
                     seed: int = 42, settings_defaults: dict | None = None,
                     partitions: int | None = None, group_by_length: bool = True,
                     profile: ResourceProfile | None = None) -> DataFrame:
    """Answers every question with the user's model: prompt, tokenize, truncate, left-pad, generate, strip, decode.

    ``model_factory()`` is called once per task and must return an object whose
    ``generate(input_ids, attention_mask, settings, seeds)`` returns, per row,
    the padded prompt ids followed by the new ids. Per-row settings come from
    the columns ``max_new_tokens, temperature, top_p, top_k, do_sample`` when
    present, else from ``settings_defaults``. Generation stops at the first EOS
    or after ``max_new_tokens`` ids. Null questions give null answers.
    ``partitions`` spreads the requests over that many tasks by a hash of their
    ids first; generation costs far more per row than the shuffle of the requests.
    ``group_by_length`` sorts each partition by question length, so batches
    hold prompts of similar width and waste less padding; answers do not change.
    ``profile`` asks for resources for this stage alone, such as one GPU a task.
    """
    defaults = {**DEFAULTS, "do_sample": True, **(settings_defaults or {})}
    setting_cols = [c for c in ("max_new_tokens", "temperature", "top_p", "top_k", "do_sample") if c in df.columns]
    base = df.select(*id_cols, question_col, *setting_cols)
    if partitions:
        base = base.repartition(partitions, *id_cols)
    if group_by_length:
        base = base.sortWithinPartitions(F.length(question_col))
    schema = StructType([f for f in base.schema.fields] + GENERATION_FIELDS)
    pad_id, eos_id = tokenizer.padding_id, tokenizer.eos_id

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for pdf in parts:
            for start in range(0, len(pdf), batch_size):
                chunk = pdf.iloc[start:start + batch_size].reset_index(drop=True)
                questions = chunk[question_col].tolist()
                prompts = [None if q is None else INST_OPEN + str(q) + INST_CLOSE for q in questions]
                encoded = encode_texts(tokenizer, prompts)
                live = [i for i, e in enumerate(encoded) if e is not None]
                answers: list = [None] * len(chunk)
                n_new: list = [None] * len(chunk)
                n_prompt: list = [None] * len(chunk)
                truncated: list = [None] * len(chunk)
                if live:
                    cut = [encoded[i][:max_length] for i in live]
                    width = max(len(c) for c in cut)
                    ids = np.full((len(cut), width), pad_id, dtype=np.int64)
                    mask = np.zeros((len(cut), width), dtype=np.int64)
                    for r, c in enumerate(cut):
                        if c:
                            ids[r, width - len(c):] = c
                            mask[r, width - len(c):] = 1
                    settings = []
                    for i in live:
                        row = {k: (chunk.at[i, k] if k in chunk.columns and pd.notna(chunk.at[i, k]) else v)
                               for k, v in defaults.items()}
                        settings.append(row)
                    keys = [":".join(str(chunk.at[i, c]) for c in id_cols) for i in live]
                    seeds = [row_seed(seed, k) for k in keys]
                    outputs = model.generate(ids, mask, settings, seeds)
                    new_ids = []
                    for out, s in zip(outputs, settings):
                        new = [int(x) for x in out[width:]][: int(s["max_new_tokens"])]
                        if eos_id in new:
                            new = new[: new.index(eos_id) + 1]
                        new_ids.append(new)
                    texts = decode_ids(tokenizer, new_ids)
                    for r, i in enumerate(live):
                        answers[i], n_new[i] = texts[r], len(new_ids[r])
                        n_prompt[i], truncated[i] = len(cut[r]), len(encoded[i]) > max_length
                chunk["answer"] = answers
                chunk["n_new_tokens"] = pd.array(n_new, dtype="Int32")
                chunk["n_prompt_tokens"] = pd.array(n_prompt, dtype="Int32")
                chunk["was_truncated"] = pd.array(truncated, dtype="boolean")
                yield chunk

    return base.mapInPandas(run, schema, profile=profile)
