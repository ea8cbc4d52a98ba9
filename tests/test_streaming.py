"""Streaming jobs: the final table equals the reference SQL, and a restart from the checkpoint with more input
neither loses nor doubles rows."""

import os
import shutil

import pyarrow.parquet as pq
import pytest

from sftloom.streaming import jobs as S
from tests.oracle import assert_same

CASES = [
    ("qa_records", S.stream_record_intake, S.RECORD_INTAKE_SQL),
    ("train_log", S.stream_training_monitor, S.TRAINING_MONITOR_SQL),
    ("generations", S.stream_generation_collector, S.GENERATION_COLLECTOR_SQL),
    ("train_log", S.stream_log_throughput_windows, S.LOG_WINDOWS_SQL),
    ("eval_scores", S.stream_eval_loss, S.EVAL_LOSS_STREAM_SQL),
]


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_whole_input_matches_sql(spark, sf001, table, job, sql, scratch):
    assert_same(job(spark, sf001, out_dir=f"{scratch}/out"), sf001, sql)


@pytest.mark.parametrize("table,job,sql", CASES, ids=[c[1].__name__ for c in CASES])
def test_restart_with_more_input(spark, sf001, table, job, sql, scratch):
    src = f"{scratch}/tables"
    os.makedirs(src)
    for name in ("qa_records", "runs", "train_log", "token_seqs", "eval_scores", "prompts", "generations", "vocab"):
        if name != table:
            shutil.copy(f"{sf001}/{name}.parquet", f"{src}/{name}.parquet")
    rows = pq.read_table(f"{sf001}/{table}.parquet")
    # Later rows first: reloads and retries arrive before the loads they replace.
    half = rows.num_rows // 2
    pq.write_table(rows.slice(half), f"{src}/{table}-0.parquet")
    out = f"{scratch}/out"
    job(spark, src, out_dir=out)
    pq.write_table(rows.slice(0, half), f"{src}/{table}-1.parquet")
    assert_same(job(spark, src, out_dir=out), sf001, sql)


def test_continuous_run_picks_up_new_files(spark, sf001, scratch):
    from sftloom.sources.tables import stream_table

    src = f"{scratch}/tables"
    os.makedirs(src)
    rows = pq.read_table(f"{sf001}/eval_scores.parquet")
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), f"{src}/eval_scores-0.parquet")
    job = S.eval_loss(spark, stream_table(spark, src, "eval_scores"), f"{scratch}/out")
    query = job.start(processing_time="1 second")
    try:
        query.processAllAvailable()
        pq.write_table(rows.slice(half), f"{src}/eval_scores-1.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same(job.read(), sf001, S.EVAL_LOSS_STREAM_SQL)


def test_a_table_folder_is_watched_for_new_files(spark, sf001, scratch):
    table = f"{scratch}/tables/eval_scores.parquet"
    os.makedirs(table)
    rows = pq.read_table(f"{sf001}/eval_scores.parquet")
    half = rows.num_rows // 2
    pq.write_table(rows.slice(0, half), f"{table}/part-0.parquet")
    out = f"{scratch}/out"
    S.stream_eval_loss(spark, f"{scratch}/tables", out_dir=out)
    pq.write_table(rows.slice(half), f"{table}/part-1.parquet")
    assert_same(S.stream_eval_loss(spark, f"{scratch}/tables", out_dir=out), sf001, S.EVAL_LOSS_STREAM_SQL)


def test_the_monitor_follows_corrections_without_reading_its_history(spark, scratch):
    schema = "run_id long, step long, ts timestamp, kind string, loss double, eval_loss double"
    # Made-up log entries: (step, seconds, kind, metric), one list for each batch, and the summary after it.
    nan = float("nan")
    batches = [
        ([(0, 0, "eval", 5.0)], (None, None, 0, 5.0, False)),
        ([(10, 0, "train", 3.0), (10, 1, "eval", 2.0), (20, 2, "train", 2.0)], (20, 2.0, 10, 2.0, False)),
        ([(20, 3, "eval", 2.5)], (20, 2.0, 20, 2.5, True)),
        ([(20, 4, "eval", 1.5), (30, 5, "train", nan)], (30, 2.0, 20, 1.5, False)),
        ([(20, 4, "eval", 1.75), (20, 1, "eval", 9.0)], (30, 2.0, 20, 1.75, False)),
        ([(20, 9, "train", None)], (30, 3.0, 20, 1.75, False)),
        ([(10, 9, "train", None), (20, 9, "eval", nan)], (30, None, 10, 2.0, False)),
    ]
    for entries, want in batches:
        rows = [(1, step, kind, ts, *((m, None) if kind == "train" else (None, m))) for step, ts, kind, m in entries]
        (spark.createDataFrame(rows, "run_id long, step long, kind string, s long, loss double, eval_loss double")
         .selectExpr("run_id", "step", "timestamp_seconds(s) as ts", "kind", "loss", "eval_loss").coalesce(1).write.mode("append").parquet(f"{scratch}/in"))
        got = S.training_monitor(spark, spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/out").run().first()
        assert tuple(got) == (1, *want)
    assert not os.path.exists(f"{scratch}/out/resolved")
