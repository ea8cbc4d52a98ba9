"""The streaming jobs.

Each builder takes an unbounded DataFrame and an output folder and returns a :class:`StreamJob`: ``run()``
processes what is available and returns the maintained table, ``start()`` keeps the query running.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from sftloom.functions import arrays as A
from sftloom.functions.templates import format_inst
from sftloom.operators import eval_metrics as em
from sftloom.operators import training_log as tl
from sftloom.operators.records import rejection_reason
from sftloom.operators.tokens import decode_with_vocab, vocab_lookup
from sftloom.plans.inference import DECODE_GENERATIONS_SQL
from sftloom.sources.changelog import read_latest, write_batch
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import stream_table
from sftloom.streaming.run_monitor import OUTPUT, RunMonitor
from sftloom.streaming.runner import run_stream


@dataclass
class StreamJob:
    """A streaming query with its sink and checkpoint, and a reader of the table it maintains."""

    stream: DataFrame
    sink: Callable[[DataFrame, int], None]
    checkpoint: str
    read: Callable[[], DataFrame]
    # Whether the job looks up its state by key, which needs the RocksDB state store.
    keyed_state: bool = False

    def run(self) -> DataFrame:
        """Processes everything available, stops, and returns the maintained table."""
        run_stream(self.stream, self.sink, self.checkpoint, keyed_state=self.keyed_state)
        return self.read()

    def start(self, processing_time: str = "1 minute", name: str | None = None) -> StreamingQuery:
        """Starts the query continuously; :meth:`read` gives the table as it stands."""
        return run_stream(self.stream, self.sink, self.checkpoint, processing_time=processing_time, name=name, keyed_state=self.keyed_state)


INTAKE_SCHEMA = StructType([StructField("record_id", LongType()), StructField("ingested_at", TimestampType()),
                            StructField("status", StringType()), StructField("text", StringType())])


def record_intake(spark: SparkSession, records: DataFrame, out_dir: str) -> StreamJob:
    """Keeps the newest version of each record as loads arrive, formats complete ones, quarantines the rest.

    The state holds one struct per record id; an older load arriving late
    never replaces a newer one because the state keeps the greatest
    ``(ingested_at, record_json)``. :func:`quarantined_records` reads the incomplete ones.
    """
    latest = records.groupBy("record_id").agg(
        F.max(F.struct("ingested_at", "record_json", "question", "response")).alias("v"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            "record_id", F.col("v.ingested_at").alias("ingested_at"),
            F.coalesce(rejection_reason("v.question", "v.response"), F.lit("kept")).alias("status"),
            format_inst(F.col("v.question"), F.col("v.response")).alias("text"))
        write_batch(rows, f"{out_dir}/current", batch_id)

    return StreamJob(latest, sink, f"{out_dir}/checkpoint",
                     lambda: read_latest(spark, f"{out_dir}/current", ["record_id"], INTAKE_SCHEMA))


def quarantined_records(spark: SparkSession, out_dir: str) -> DataFrame:
    """Records whose newest version is incomplete, with the reason as ``status``; a later complete load frees a record."""
    newest = read_latest(spark, f"{out_dir}/current", ["record_id"], INTAKE_SCHEMA)
    return newest.where(F.col("status") != "kept").drop("text")


MONITOR_SCHEMA = StructType([StructField("run_id", LongType()), StructField("last_step", LongType()),
                             StructField("last_loss", DoubleType()), StructField("last_eval_step", LongType()),
                             StructField("last_eval_loss", DoubleType()), StructField("overfit_alert", BooleanType())])


def training_monitor(spark: SparkSession, log: DataFrame, out_dir: str) -> StreamJob:
    """Follows training logs: each batch updates what is remembered of the runs it touches, and their summaries."""
    metric = F.when(F.col("kind") == "train", tl.value("loss")).otherwise(tl.value("eval_loss"))
    entries = log.select("run_id", "step", "kind", F.unix_micros("ts").alias("ts"), metric.alias("metric"))
    summaries = entries.groupBy("run_id").transformWithStateInPandas(RunMonitor(), OUTPUT, "update", "none")

    def sink(batch: DataFrame, batch_id: int) -> None:
        missing = [F.when(~F.isnan(c), F.col(c)).alias(c) if c in ("last_loss", "last_eval_loss") else F.col(c) for c in batch.columns]
        write_batch(batch.select(missing), f"{out_dir}/summary", batch_id)

    return StreamJob(summaries, sink, f"{out_dir}/checkpoint",
                     lambda: read_latest(spark, f"{out_dir}/summary", ["run_id"], MONITOR_SCHEMA), keyed_state=True)


ANSWER_SCHEMA = StructType([StructField("request_id", LongType()), StructField("attempt", IntegerType()),
                            StructField("model_tag", StringType()), StructField("n_new_tokens", IntegerType()),
                            StructField("answer", StringType())])


def generation_collector(spark: SparkSession, generations: DataFrame, prompts: DataFrame, vocab: DataFrame,
                         out_dir: str) -> StreamJob:
    """Keeps, per known request, the best successful output seen so far and its decoded answer."""
    ok = generations.where((F.col("status") == "ok") & F.col("output_ids").isNotNull())
    known = ok.join(prompts.select("request_id"), "request_id", "left_semi")
    best = known.groupBy("request_id").agg(
        F.max(F.struct("attempt", "finished_at", "output_ids", "model_tag", "prompt_len")).alias("v"))
    lookup = vocab_lookup(vocab)

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("request_id", "v.attempt", "v.model_tag",
                            A.strip_prompt("v.output_ids", F.col("v.prompt_len")).alias("new_ids"))
        decoded = decode_with_vocab(rows, lookup, "new_ids", "answer")
        write_batch(decoded.select("request_id", "attempt", "model_tag",
                                   F.size("new_ids").cast("int").alias("n_new_tokens"), "answer"),
                    f"{out_dir}/answers", batch_id)

    return StreamJob(best, sink, f"{out_dir}/checkpoint",
                     lambda: read_latest(spark, f"{out_dir}/answers", ["request_id"], ANSWER_SCHEMA))


WINDOW_SCHEMA = StructType([StructField("run_id", LongType()), StructField("window_start", TimestampType()),
                            StructField("n_entries", LongType()), StructField("n_steps", LongType()),
                            StructField("min_step", LongType()), StructField("max_step", LongType())])


def log_throughput_windows(spark: SparkSession, log: DataFrame, out_dir: str, minutes: int = 10) -> StreamJob:
    """Train entries per run in tumbling event-time windows; repeats count once and any lateness is accepted.

    Accepting any lateness means no watermark, so the de-duplication and window
    state is kept for the life of the query.
    """
    entries = log.where(F.col("kind") == "train").dropDuplicates()
    windows = entries.groupBy("run_id", F.window("ts", f"{minutes} minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_entries"), F.collect_set("step").alias("_steps"),
        F.min("step").alias("min_step"), F.max("step").alias("max_step"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("run_id", F.col("w.start").alias("window_start"), "n_entries",
                                 F.size("_steps").cast("long").alias("n_steps"), "min_step", "max_step"),
                    f"{out_dir}/windows", batch_id)

    return StreamJob(windows, sink, f"{out_dir}/checkpoint",
                     lambda: read_latest(spark, f"{out_dir}/windows", ["run_id", "window_start"], WINDOW_SCHEMA))


EVAL_SCHEMA = StructType([StructField("run_id", LongType()), StructField("step", LongType()),
                          StructField("n_tokens", LongType()), StructField("loss", DoubleType()),
                          StructField("accuracy", DoubleType())])


def eval_loss(spark: SparkSession, scores: DataFrame, out_dir: str) -> StreamJob:
    """Running token loss and accuracy per run and step; the checkpointed sums count each row once."""
    sums = em.with_row_scores(scores).groupBy("run_id", "step").agg(
        F.sum("_n_tokens").alias("n_tokens"), F.sum("_sum_lp").alias("_s"), F.sum("_n_correct").alias("_c"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        n = F.col("n_tokens")
        write_batch(batch.select("run_id", "step", "n_tokens", F.when(n > 0, -F.col("_s") / n).alias("loss"),
                                 F.when(n > 0, F.col("_c") / n).alias("accuracy")), f"{out_dir}/metrics", batch_id)

    return StreamJob(sums, sink, f"{out_dir}/checkpoint",
                     lambda: read_latest(spark, f"{out_dir}/metrics", ["run_id", "step"], EVAL_SCHEMA))


def stream_record_intake(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Record intake over the record table read as a stream; returns the final table."""
    out_dir = out_dir or job_dir(spark, "stream_record_intake")
    return record_intake(spark, stream_table(spark, tables_dir, "qa_records"), out_dir).run()


def stream_training_monitor(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Training monitor over the training log read as a stream; returns the final table."""
    out_dir = out_dir or job_dir(spark, "stream_training_monitor")
    return training_monitor(spark, stream_table(spark, tables_dir, "train_log"), out_dir).run()


def stream_generation_collector(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Answer collector over generation outputs read as a stream; returns the final table."""
    from sftloom.sources.tables import read_table

    out_dir = out_dir or job_dir(spark, "stream_generation_collector")
    return generation_collector(spark, stream_table(spark, tables_dir, "generations"),
                                read_table(spark, tables_dir, "prompts"), read_table(spark, tables_dir, "vocab"), out_dir).run()


def stream_log_throughput_windows(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ten-minute progress windows over the training log read as a stream; returns the final table."""
    out_dir = out_dir or job_dir(spark, "stream_log_throughput_windows")
    return log_throughput_windows(spark, stream_table(spark, tables_dir, "train_log"), out_dir).run()


def stream_eval_loss(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Running eval loss and accuracy over the score table read as a stream; returns the final table."""
    out_dir = out_dir or job_dir(spark, "stream_eval_loss")
    return eval_loss(spark, stream_table(spark, tables_dir, "eval_scores"), out_dir).run()


# Reference SQL (DuckDB): each job's final table once the whole input has arrived.
RECORD_INTAKE_SQL = """WITH cur AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY record_id
                  ORDER BY ingested_at DESC, record_json DESC) AS rn FROM qa_records) WHERE rn = 1)
SELECT record_id, ingested_at,
       CASE WHEN question IS NULL AND response IS NULL THEN 'missing_both' WHEN question IS NULL THEN 'missing_question'
            WHEN response IS NULL THEN 'missing_answer' ELSE 'kept' END AS status,
       '<s>[INST] ' || question || ' [/INST] ' || response || ' </s>' AS text
FROM cur"""

_RESOLVED_FOR_MONITOR = """(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY run_id, step, kind ORDER BY ts DESC,
      CASE WHEN kind = 'train' THEN (CASE WHEN isnan(loss) THEN NULL ELSE loss END)
           ELSE (CASE WHEN isnan(eval_loss) THEN NULL ELSE eval_loss END) END DESC NULLS LAST,
      loss DESC NULLS LAST, eval_loss DESC NULLS LAST) AS rn FROM train_log) WHERE rn = 1)"""

TRAINING_MONITOR_SQL = f"""WITH r AS (SELECT run_id, step, kind, CASE WHEN isnan(loss) THEN NULL ELSE loss END AS l,
                  CASE WHEN isnan(eval_loss) THEN NULL ELSE eval_loss END AS e FROM {_RESOLVED_FOR_MONITOR}),
p AS (SELECT t.run_id, t.step, t.l AS tl, v.e AS el FROM r t JOIN r v ON t.run_id = v.run_id AND t.step = v.step
      WHERE t.kind = 'train' AND v.kind = 'eval' AND t.l IS NOT NULL AND v.e IS NOT NULL),
o AS (SELECT run_id, coalesce(el - lag(el) OVER w > 0 AND tl - lag(tl) OVER w < 0, false) AS a
      FROM p WINDOW w AS (PARTITION BY run_id ORDER BY step)),
alerts AS (SELECT run_id, bool_or(a) AS a FROM o GROUP BY run_id)
SELECT r.run_id, max(CASE WHEN kind = 'train' THEN step END) AS last_step,
       arg_max(l, CASE WHEN kind = 'train' AND l IS NOT NULL THEN step END) AS last_loss,
       max(CASE WHEN kind = 'eval' AND e IS NOT NULL THEN step END) AS last_eval_step,
       arg_max(e, CASE WHEN kind = 'eval' AND e IS NOT NULL THEN step END) AS last_eval_loss,
       coalesce(max(alerts.a), false) AS overfit_alert
FROM r LEFT JOIN alerts USING (run_id) GROUP BY r.run_id"""

# The collector's final table equals the batch decoding of final generations.
GENERATION_COLLECTOR_SQL = DECODE_GENERATIONS_SQL

LOG_WINDOWS_SQL = """WITH d AS (SELECT DISTINCT * FROM train_log WHERE kind = 'train')
SELECT run_id, time_bucket(INTERVAL '10 minutes', ts) AS window_start, count(*)::BIGINT AS n_entries,
       count(DISTINCT step)::BIGINT AS n_steps, min(step) AS min_step, max(step) AS max_step
FROM d GROUP BY run_id, time_bucket(INTERVAL '10 minutes', ts)"""

EVAL_LOSS_STREAM_SQL = """WITH r AS (SELECT run_id, step, len(list_filter(label_ids, lambda x: x <> -100)) AS nt,
    coalesce(list_sum(list_transform(range(len(label_ids)),
      lambda i: CASE WHEN label_ids[i + 1] <> -100 THEN logprobs[i + 1] ELSE 0.0 END)), 0.0) AS s,
    len(list_filter(range(len(label_ids)), lambda i: label_ids[i + 1] <> -100 AND label_ids[i + 1] = pred_ids[i + 1])) AS nc
  FROM eval_scores WHERE label_ids IS NOT NULL AND pred_ids IS NOT NULL AND logprobs IS NOT NULL
    AND len(label_ids) = len(pred_ids) AND len(label_ids) = len(logprobs))
SELECT run_id, step, sum(nt)::BIGINT AS n_tokens, CASE WHEN sum(nt) > 0 THEN -sum(s) / sum(nt) END AS loss,
       CASE WHEN sum(nt) > 0 THEN sum(nc) / sum(nt) END AS accuracy
FROM r GROUP BY run_id, step"""
