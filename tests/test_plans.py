"""Physical-plan properties that keep the jobs scalable: pruned scans, partial aggregation, bounded
single-partition steps and per-partition limits for top-k."""

import contextlib
import io
import re

from sftloom.plans import prepare, records, tokens, training


def plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_split_reads_only_ids_and_ranks_without_sorting_all_rows_in_one_task(spark, sf001):
    p = plan(prepare.train_eval_split_job(spark, sf001))
    assert set(re.findall(r"ReadSchema: (.*)", p)) == {"struct<record_id:bigint>"}
    # The only single-partition exchange feeds the window over per-bucket counts.
    singles = [m.start() for m in re.finditer(r"SinglePartition", p)]
    assert len(singles) <= 1
    assert "BroadcastExchange" in p


def test_latest_version_is_aggregated_map_side_and_prunes_long_fields(spark, sf001):
    p = plan(records.repeated_questions(spark, sf001))
    assert "partial_max" in p
    assert "reasoning" not in " ".join(re.findall(r"ReadSchema: (.*)", p))


def test_top_k_queries_limit_rows_before_the_shuffle(spark, sf001):
    for df in (training.hardest_eval_examples(spark, sf001), tokens.token_frequency_top_k(spark, sf001)):
        p = plan(df)
        assert "WindowGroupLimit" in p and "Partial" in p


def test_token_counts_combine_before_the_shuffle(spark, sf001):
    p = plan(tokens.approx_token_heavy_hitters(spark, sf001))
    assert "partial_count" in p
