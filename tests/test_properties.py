"""Properties of splits, filters, padding and packing over generated inputs."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from sftloom.operators import ordering as O
from sftloom.operators import records as R
from sftloom.operators import tokens as T

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(ids=st.sets(st.integers(-10**12, 10**12), min_size=2, max_size=200),
       test_size=st.floats(0.01, 0.6), parts=st.integers(1, 9), seed=st.integers(0, 1000))
def test_split_is_exact_disjoint_and_layout_free(spark, ids, test_size, parts, seed):
    n = len(ids)
    if n - math.ceil(test_size * n) <= 0:
        return
    df = spark.createDataFrame([(i,) for i in ids], "record_id long")
    a = {r.record_id: (r.shuffle_rank, r.split) for r in O.train_eval_split(df, ["record_id"], test_size, seed).collect()}
    b = {r.record_id: (r.shuffle_rank, r.split) for r in
         O.train_eval_split(df.repartition(parts), ["record_id"], test_size, seed, bucket_digits=1).collect()}
    assert a == b and set(a) == ids
    assert sorted(v[0] for v in a.values()) == list(range(1, n + 1))
    assert sum(1 for v in a.values() if v[1] == "eval") == math.ceil(test_size * n)


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.text(max_size=5)), st.one_of(st.none(), st.text(max_size=5))),
                     min_size=1, max_size=40))
def test_filter_and_rejections_partition_the_input(spark, rows):
    df = spark.createDataFrame([(i, q, a) for i, (q, a) in enumerate(rows)],
                               "record_id long, question string, response string")
    kept = {r.record_id for r in R.drop_incomplete(df).collect()}
    rejected = {r.record_id for r in R.rejected_records(df, keep=("record_id",)).collect()}
    assert kept.isdisjoint(rejected) and kept | rejected == set(range(len(rows)))


@SETTINGS
@given(seqs=st.lists(st.lists(st.integers(3, 50), max_size=12), min_size=1, max_size=30),
       block=st.integers(1, 16), batch=st.integers(1, 4))
def test_packing_conserves_tokens_and_masks_count_real_ids(spark, seqs, block, batch):
    df = spark.createDataFrame([(i, s) for i, s in enumerate(seqs)], "seq_id long, input_ids array<int>")
    stream = [t for s in seqs for t in s + [0]]
    blocks = T.pack_sequences(df, "seq_id", block, eos_id=0, drop_last=False).orderBy("block_id").collect()
    assert [t for b in blocks for t in b.input_ids] == stream
    assert [b.block_id for b in blocks] == list(range(len(blocks)))
    padded = T.pad_batches(df.withColumn("mb", F.floor(F.col("seq_id") / batch)), ["mb"], pad_id=0).collect()
    for r in padded:
        original = seqs[r.seq_id]
        assert sum(r.attention_mask) == len(original) and r.input_ids[:len(original)] == original
        width = max(len(seqs[j]) for j in range(len(seqs)) if j // batch == r.seq_id // batch)
        assert len(r.input_ids) == width
