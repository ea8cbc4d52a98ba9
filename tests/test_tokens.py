"""Token operators on small arrays built here, and brute-force checks of the token queries."""

import math
import time
from collections import Counter
from dataclasses import dataclass

import duckdb
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from sftloom.functions import arrays as A
from sftloom.operators import tokenizer
from sftloom.operators import tokens as T
from sftloom.operators.inference import generate_answers, prompt_token_counts
from sftloom.operators.tokenizer import TokenizerSpec, decode_tokens, default_tokenizer_spec, tokenize
from sftloom.plans import inference as inf
from sftloom.plans import tokens as tk
from sftloom.plans import training as tr
from tests.echo_model import PromptEchoModel


def test_truncate(spark):
    df = spark.createDataFrame([(1, [1, 2, 3]), (2, []), (3, None)], "seq_id long, input_ids array<int>")
    got = {r.seq_id: (r.input_ids, r.n_tokens, r.was_truncated) for r in T.truncate_tokens(df, 2).collect()}
    assert got == {1: ([1, 2], 2, True), 2: ([], 0, False), 3: (None, None, None)}


def test_pad_and_labels(spark):
    df = spark.createDataFrame([(0, [5, 6, 0]), (0, [7])], "mb long, input_ids array<int>")
    rows = T.causal_lm_labels(T.pad_batches(df, ["mb"], pad_id=0)).orderBy(F.size(F.array_remove("attention_mask", 0)).desc()).collect()
    assert [(r.input_ids, r.attention_mask, r.labels) for r in rows] == [
        ([5, 6, 0], [1, 1, 1], [5, 6, 0]), ([7, 0, 0], [1, 0, 0], [7, -100, -100])]
    left = T.pad_batches(df, ["mb"], pad_id=0, side="left").where(F.size(F.array_remove("attention_mask", 0)) == 1).first()
    assert (left.input_ids, left.attention_mask) == ([0, 0, 7], [0, 0, 1])


def test_pack_small(spark):
    df = spark.createDataFrame([(1, [1, 2, 3]), (2, [4]), (3, [5, 6])], "seq_id long, input_ids array<int>")
    kept = [(r.block_id, r.input_ids, r.n_examples) for r in T.pack_sequences(df, "seq_id", 4, 0).orderBy("block_id").collect()]
    assert kept == [(0, [1, 2, 3, 0], 1), (1, [4, 0, 5, 6], 2)]
    all_blocks = T.pack_sequences(df, "seq_id", 4, 0, drop_last=False).orderBy("block_id").collect()
    assert all_blocks[-1].input_ids == [0]


def test_strip(spark):
    df = spark.createDataFrame([([0, 5, 6, 8, 9], 3), ([0, 5, 6, 8, 9], 5), ([1], 7)], "ids array<int>, n int")
    assert [r.s for r in df.select(A.strip_prompt("ids", F.col("n")).alias("s")).collect()] == [[8, 9], [], []]


def test_pack_token_blocks_matches_a_brute_force(spark, sf001):
    rows = pq.read_table(f"{sf001}/token_seqs.parquet").to_pylist()
    seqs = sorted((r["seq_id"], r["input_ids"]) for r in rows if r["tokenizer"] == "bpe8k-a" and r["input_ids"] is not None)
    stream, owner = [], []
    for sid, ids in seqs:
        stream += list(ids) + [2]
        owner += [sid] * (len(ids) + 1)
    want = {}
    for b in range(len(stream) // 512):
        want[b] = (stream[b * 512:(b + 1) * 512], len(set(owner[b * 512:(b + 1) * 512])))
    got = {r.block_id: (r.input_ids, r.n_examples) for r in tk.pack_token_blocks(spark, sf001).collect()}
    assert got == want


def test_shuffle_epochs_are_permutations(spark, sf001):
    out = tk.shuffle_epochs(spark, sf001).collect()
    n = len({r.seq_id for r in out})
    for e in range(3):
        assert sorted(r.position for r in out if r.epoch == e) == list(range(n))
    orders = [[r.seq_id for r in sorted((x for x in out if x.epoch == e), key=lambda x: x.position)] for e in range(3)]
    assert orders[0] != orders[1] != orders[2]


def test_build_training_batches_structure(spark, sf001):
    run = pq.read_table(f"{sf001}/runs.parquet").to_pylist()
    cfg = min((r for r in run if (r["max_steps"] or 0) > 0 or r["num_epochs"] is not None), key=lambda r: r["run_id"])
    B, G, S, L = cfg["batch_size"], cfg["grad_accum"], cfg["max_steps"], cfg["max_seq_length"]
    seqs = {r["seq_id"]: list(r["input_ids"])[:L] for r in pq.read_table(f"{sf001}/token_seqs.parquet").to_pylist()
            if r["tokenizer"] == "bpe8k-a" and r["input_ids"] is not None}
    n = len(seqs)
    rows = tk.build_training_batches(spark, sf001).collect()
    spe = math.ceil(n / (B * G))
    if S > 0:
        assert max(r.step for r in rows) == S and len(rows) == sum(
            1 for e in range(math.ceil(S / spe)) for p in range(n) if e * spe + p // (B * G) + 1 <= S)
    widths = {}
    for r in rows:
        assert r.micro_batch == r.position // B and r.slot == r.position % B
        assert r.step == r.epoch * spe + r.position // (B * G) + 1
        orig = seqs[r.seq_id]
        assert r.input_ids[:len(orig)] == orig and all(x == 2 for x in r.input_ids[len(orig):])
        assert r.attention_mask == [1] * len(orig) + [0] * (len(r.input_ids) - len(orig))
        assert r.labels == orig + [-100] * (len(r.input_ids) - len(orig))
        widths.setdefault((r.epoch, r.micro_batch), set()).add(len(r.input_ids))
    for (e, mb), ws in widths.items():
        members = [r for r in rows if r.epoch == e and r.micro_batch == mb]
        assert ws == {max(len(seqs[m.seq_id]) for m in members)}


def test_smoothed_loss_curve_matches_the_recurrence(spark, sf001):
    resolved = {(r.run_id, r.step): r.loss for r in
                tr.resolve_restarted_log(spark, sf001).where("kind = 'train'").collect()}
    got = {(r.run_id, r.step): r.smoothed for r in tr.smoothed_loss_curve(spark, sf001).collect()}
    runs = {}
    for (run, step), loss in sorted(resolved.items()):
        if loss is None or math.isnan(loss):
            continue
        prev = runs.get(run)
        runs[run] = loss if prev is None else 0.6 * prev + 0.4 * loss
        assert got[(run, step)] == pytest.approx(runs[run], rel=1e-12)
    assert len(got) == sum(1 for v in resolved.values() if v is not None and not math.isnan(v))


def test_approximate_queries_meet_their_error_bounds(spark, sf001):
    rows = pq.read_table(f"{sf001}/token_seqs.parquet").to_pylist()
    by_tok = {}
    for r in rows:
        if r["input_ids"] is not None:
            by_tok.setdefault(r["tokenizer"], []).append(list(r["input_ids"]))
    for r in tk.approx_sequence_length_quantiles(spark, sf001).collect():
        sizes = sorted(len(x) for x in by_tok[r.tokenizer])
        n = len(sizes)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in sizes
            ranks = [i + 1 for i, s in enumerate(sizes) if s == v]
            assert min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)
    hh = {(r.tokenizer, r.token_id): r.approx_count for r in tk.approx_token_heavy_hitters(spark, sf001).collect()}
    for tok, seqs in by_tok.items():
        counts = Counter(i for s in seqs for i in s)
        N = sum(counts.values())
        for i, c in counts.items():
            if c > 0.005 * N:
                assert abs(hh[(tok, i)] - c) <= 0.001 * N
            if c < 0.8 * 0.005 * N:
                assert (tok, i) not in hh


def test_approx_distinct_questions_bound(spark, sf001):
    from sftloom.plans import records
    con = duckdb.connect()
    exact = dict(con.execute(f"""SELECT src_file, count(DISTINCT question) FROM (SELECT * FROM (SELECT *, row_number() OVER
        (PARTITION BY record_id ORDER BY ingested_at DESC, record_json DESC) rn FROM '{sf001}/qa_records.parquet') WHERE rn = 1)
        WHERE question IS NOT NULL GROUP BY src_file""").fetchall())
    for r in records.approx_distinct_questions(spark, sf001).collect():
        assert abs(r.approx_distinct - exact[r.src_file]) <= max(2, 0.05 * exact[r.src_file])
        assert r.approx_distinct <= r.n_records


def test_tokenizer_round_trip_and_ids(spark, sf001):
    spec = default_tokenizer_spec()
    from tokenizers import Tokenizer
    tok = Tokenizer.from_file(spec.path)
    # Made-up text for the test, with markers, non-ASCII and emoji.
    texts = ["<s>[INST] q é [/INST] a 😀 </s>", "", None, "  two  spaces\n"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "k long, text string")
    enc = tokenize(df, "text", spec)
    back = {r.k: (r.input_ids, r.n_tokens, r.back) for r in decode_tokens(enc, "input_ids", spec, out="back").collect()}
    for i, t in enumerate(texts):
        ids, n, text = back[i]
        if t is None:
            assert ids is None and n is None and text is None
        else:
            assert ids == tok.encode(t, add_special_tokens=False).ids and n == len(ids) and text == t
    with_eos = tokenize(df.where("k = 0"), "text", spec, add_eos=True).first()
    assert with_eos.input_ids[-1] == spec.eos_id


@dataclass(frozen=True)
class SmallGroups(TokenizerSpec):
    """A tokenizer that refuses more than a few texts at a time."""

    def load(self):
        return self

    def encode_batch(self, texts, **options):
        assert sum(map(len, texts)) < 150
        return TokenizerSpec.load(self).encode_batch(texts, **options)


def rows_in_one_task(spark):
    """Made-up questions for the test, every ninth null, and their token ids."""
    df = spark.createDataFrame([(i, f"question {i} " * (i % 4) if i % 9 else None) for i in range(300)], "request_id long, prompt string").coalesce(1)
    tok = default_tokenizer_spec().load()
    return df, {r.request_id: None if r.prompt is None else tok.encode(r.prompt, add_special_tokens=False).ids for r in df.collect()}


def test_tokens_of_many_groups_stay_with_their_rows(spark, monkeypatch):
    monkeypatch.setattr(tokenizer, "CHARS_AT_ONCE", 100)
    df, want = rows_in_one_task(spark)
    spec = SmallGroups(**vars(default_tokenizer_spec()))
    assert {r.request_id: r.input_ids for r in tokenize(df, "prompt", spec).collect()} == want


def test_prompts_are_counted_in_groups_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(tokenizer, "CHARS_AT_ONCE", 100)
    df, want = rows_in_one_task(spark)
    counted = prompt_token_counts(df, SmallGroups(**vars(default_tokenizer_spec()))).collect()
    assert {r.request_id: r.n_prompt_tokens for r in counted} == {i: None if ids is None else len(ids) for i, ids in want.items()}


def test_a_task_encodes_and_decodes_in_its_own_thread(spark):
    spec = default_tokenizer_spec()

    def shares(batches):
        for _ in batches:
            spec.load()
            whole, own = time.process_time(), time.thread_time()
            # Made-up questions for the test.
            for i in range(40):
                tokenizer.decode_ids(spec, tokenizer.encode_texts(spec, [f"question{i}x{j} " * 20 for j in range(100)]))
            yield pd.DataFrame({"share": [(time.thread_time() - own) / (time.process_time() - whole)]})

    assert spark.range(1, numPartitions=1).mapInPandas(shares, "share double").first().share > 0.9


def test_echo_generation_returns_the_prompt(spark):
    spec = default_tokenizer_spec()
    # Made-up questions for the test; one is null and one is empty.
    df = spark.createDataFrame([(1, "What is x?"), (2, None), (3, ""), (4, "long " * 50)], "request_id long, question string")
    out = {r.request_id: r for r in generate_answers(df, ["request_id"], "question", spec,
                                                     lambda: PromptEchoModel(spec.eos_id), batch_size=2).collect()}
    assert out[1].answer == "<s>[INST] What is x? [/INST]" and out[2].answer is None
    assert out[3].answer == "<s>[INST]  [/INST]"
    capped = generate_answers(df.where("request_id = 4").withColumn("max_new_tokens", F.lit(5)), ["request_id"], "question",
                              spec, lambda: PromptEchoModel(spec.eos_id)).first()
    assert capped.n_new_tokens == 5
    short = generate_answers(df.where("request_id = 4"), ["request_id"], "question", spec,
                             lambda: PromptEchoModel(spec.eos_id), max_length=8).first()
    assert short.was_truncated and short.n_prompt_tokens == 8


def test_batch_generate_answers_query(spark, sf001):
    spec = default_tokenizer_spec()
    rows = inf.batch_generate_answers(spark, sf001, lambda: PromptEchoModel(spec.eos_id)).collect()
    questions = {r["request_id"]: r["question"] for r in pq.read_table(f"{sf001}/prompts.parquet").to_pylist()}
    assert {r.request_id for r in rows} == set(questions)
    for r in rows:
        if questions[r.request_id] is None:
            assert r.answer is None
        elif not r.was_truncated and r.n_new_tokens <= r.max_new_tokens - 1:
            assert r.answer == "<s>[INST] " + questions[r.request_id] + " [/INST]"


def test_prepared_length_profile_matches_the_tokenizer(spark, sf001):
    from tokenizers import Tokenizer

    spec = default_tokenizer_spec()
    tok = Tokenizer.from_file(spec.path)
    texts = {}
    for r in tk.tokenize_prepared_text(spark, sf001).select("split", "record_id").collect():
        texts[r.record_id] = r.split
    from sftloom.plans import prepare

    prepared = {r.record_id: r.text for r in prepare.prepare_examples(prepare.current_qa(spark, sf001)).collect()}
    want = {}
    for rid, split in texts.items():
        n = len(tok.encode(prepared[rid], add_special_tokens=False).ids) + 1
        w = want.setdefault(split, [0, 0, 0, 0])
        w[0] += 1
        w[1] += n
        w[2] = max(w[2], n)
        w[3] += n > 512
    got = {r.split: [r.n_examples, r.total_tokens, r.max_tokens, r.n_over_512] for r in tk.prepared_length_profile(spark, sf001).collect()}
    assert got == want


def test_latency_quantiles_are_real_latencies_near_their_rank(spark, sf001):
    con = duckdb.connect()
    rows = con.execute(f"""WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id
            ORDER BY attempt DESC, finished_at DESC, output_ids DESC) rn FROM '{sf001}/generations.parquet'
            WHERE status = 'ok' AND output_ids IS NOT NULL
              AND request_id IN (SELECT request_id FROM '{sf001}/prompts.parquet')) WHERE rn = 1)
        SELECT f.model_tag, (epoch_us(f.finished_at) - epoch_us(p.submitted_at)) / 1e6
        FROM f JOIN '{sf001}/prompts.parquet' p USING (request_id)""").fetchall()
    by_tag = {}
    for tag, lat in rows:
        by_tag.setdefault(tag, []).append(lat)
    got = inf.inference_latency_quantiles(spark, sf001).collect()
    assert {r.model_tag for r in got} == set(by_tag)
    for r in got:
        lats = sorted(by_tag[r.model_tag])
        n = len(lats)
        assert r.n == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(lats) if abs(x - v) < 1e-6]
            assert ranks and min(abs(k - math.ceil(q * n)) for k in ranks) <= max(1, 0.01 * n)


def test_prompt_truncation_counts_match_the_tokenizer(spark):
    from tokenizers import Tokenizer

    from sftloom.operators.inference import prompt_token_counts

    spec = default_tokenizer_spec()
    tok = Tokenizer.from_file(spec.path)
    # Made-up prompts for the test: short, empty, long and one with markers inside.
    prompts = ["<s>[INST] hi [/INST]", "<s>[INST]  [/INST]", "<s>[INST] " + "word " * 40 + "[/INST]",
               "<s>[INST] a [/INST] b [/INST]"]
    df = spark.createDataFrame(list(enumerate(prompts)), "request_id long, prompt string")
    got = {r.request_id: (r.n_prompt_tokens, r.n_cut_tokens) for r in prompt_token_counts(df, spec, 12).collect()}
    for i, p in enumerate(prompts):
        n = len(tok.encode(p, add_special_tokens=False).ids)
        assert got[i] == (n, max(n - 12, 0))


@pytest.mark.parametrize("which", ["sf0.01", "odd", "sf0.1"])
def test_prompt_truncation_check_matches_a_brute_force(spark, data_root, which):
    from tokenizers import Tokenizer

    tables = f"{data_root}/{which}"
    tok = Tokenizer.from_file(default_tokenizer_spec().path)
    want = {}
    for r in pq.read_table(f"{tables}/prompts.parquet").to_pylist():
        if r["question"] is not None:
            n = len(tok.encode("<s>[INST] " + r["question"] + " [/INST]", add_special_tokens=False).ids)
            if n > 1024:
                want[r["request_id"]] = (n, n - 1024)
    got = {r.request_id: (r.n_prompt_tokens, r.n_cut_tokens) for r in inf.prompt_truncation_check(spark, tables).collect()}
    assert got == want
    if which == "sf0.1":
        assert want


def test_grouping_by_length_does_not_change_answers(spark, sf001):
    spec = default_tokenizer_spec()
    prompts = spark.read.parquet(f"{sf001}/prompts.parquet").select("request_id", "question", "max_new_tokens")
    def answers(grouped):
        out = generate_answers(prompts, ["request_id"], "question", spec, lambda: PromptEchoModel(spec.eos_id),
                               batch_size=4, group_by_length=grouped)
        return {r.request_id: (r.answer, r.n_new_tokens) for r in out.collect()}

    assert answers(True) == answers(False)
