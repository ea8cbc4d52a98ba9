"""Batches grouped by length, and encodings that are kept."""

from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from sftloom.operators.tokenizer import default_tokenizer_spec, tokenize
from sftloom.plans import tokens
from sftloom.sources import encodings


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
def test_batches_hold_sequences_of_similar_length(spark, data_root, which):
    rows = pq.read_table(f"{data_root}/{which}/token_seqs.parquet").to_pylist()
    ids = {r["seq_id"]: r["input_ids"][:512] for r in rows if r["tokenizer"] == "bpe8k-a" and r["input_ids"] is not None}
    got = sorted(tokens.length_grouped_batches(spark, f"{data_root}/{which}").collect(), key=lambda r: r.position)
    assert [r.position for r in got] == list(range(len(ids))) and {r.seq_id for r in got} == set(ids)
    widths = defaultdict(int)
    for r in got:
        widths[r.micro_batch] = max(widths[r.micro_batch], len(ids[r.seq_id]))
    for before, r in zip([None, *got], got):
        own = ids[r.seq_id]
        pad = widths[r.micro_batch] - len(own)
        assert (r.n_tokens, r.micro_batch, r.step) == (len(own), r.position // 2, r.position // 8 + 1)
        assert (r.input_ids, r.attention_mask, r.labels) == (own + [2] * pad, [1] * len(own) + [0] * pad, own + [-100] * pad)
        assert r.position % 400 == 0 or r.n_tokens <= before.n_tokens


def test_a_second_run_encodes_only_changed_texts(spark, scratch, monkeypatch):
    spec, asked = default_tokenizer_spec(), []

    def counted(df, *args):
        asked.append(sorted(r.text for r in df.collect()))
        return tokenize(df, *args)

    monkeypatch.setattr(encodings, "tokenize", counted)
    # Made-up texts: repeated, null and empty ones.
    for texts, new in (["one", "two", "two", None, ""], ["", "one", "two"]), (["one", "three", None], ["three"]), (["two"], []):
        df = spark.createDataFrame(list(enumerate(texts)), "k long, text string")
        got = encodings.encode_with_store(df, "text", spec, f"{scratch}/store", True).collect()
        want = tokenize(df, "text", spec, True).collect()
        assert sorted(got) == sorted(want) and asked.pop() == new
