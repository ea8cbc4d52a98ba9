"""Shards hold equal numbers of rows and every source's share."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from sftloom.llm.sharding import interleave, sharded_documents, write_shards


def numbers(spark, sizes):
    """Rows of sources with the given sizes, with columns whose names clash."""
    rows = [(i, s, "x", -1, "y") for s, n in sizes.items() for i in range(n)]
    return spark.createDataFrame([(k, *r[1:]) for k, r in enumerate(rows)], "doc_id long, source string, stratum string, shard int, h string")


@pytest.mark.parametrize("sizes, n_shards", [({"a": 1000, "b": 400, "c": 37, None: 80}, 8), ({"a": 3}, 8), ({"a": 9, "b": 1}, 1)])
def test_every_shard_matches_the_mixture(spark, sizes, n_shards):
    rows = interleave(numbers(spark, sizes), n_shards, ["doc_id"]).collect()
    total = sum(sizes.values())
    assert sorted(r.doc_id for r in rows) == list(range(total)) and {r.h for r in rows} == {"y"}
    per_shard = Counter(r.shard for r in rows)
    assert set(per_shard) <= set(range(n_shards))
    assert {per_shard[s] for s in range(n_shards)} <= {total // n_shards, -(-total // n_shards)}
    for shard, n in per_shard.items():
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(n))
    mixture = Counter((r.shard, r.source) for r in rows)
    for source, size in sizes.items():
        assert all(abs(mixture[shard, source] - size / n_shards) < len(sizes) + 1 for shard in range(n_shards))


def test_places_do_not_depend_on_the_partitioning(spark):
    table = numbers(spark, {"a": 500, "b": 100})
    a, b = ({tuple(r) for r in interleave(table.repartition(n), 8, ["doc_id"]).collect()} for n in (2, 7))
    assert a == b


def test_many_small_sources_spread_over_all_shards(spark):
    rows = interleave(numbers(spark, {str(i): 1 for i in range(800)}), 8, ["doc_id"])
    sources = rows.groupBy("shard").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).collect()
    assert [r.n for r in sources] == [100] * 8 and all(r.least < 200 for r in sources)


def test_odd_rows_and_no_rows(spark, scratch):
    schema = "doc_id long, text string, source string, slot int"
    # Made-up rows: repeated ones, nulls, an empty and a very long text.
    odd = [(1, "a", "s", 0), (1, "a", "s", 0), (None, None, None, None), (2, "", "", 0), (2, "b" * 1_000_000, "t", 0)]
    written = write_shards(spark.createDataFrame(odd, schema), f"{scratch}/shards", 2, rows_per_file=2)
    got = written.collect()
    assert sorted(Counter(r.shard for r in got).values()) == [2, 3]
    assert Counter((r.doc_id, r.text) for r in got) == Counter(r[:2] for r in odd)
    assert interleave(spark.createDataFrame([], schema), 8, ["doc_id"]).count() == 0


def test_documents_keep_size_and_checksum(spark, sf001):
    got = sharded_documents(spark, sf001)
    assert got.groupBy("shard").count().agg(F.max("count") - F.min("count")).first()[0] <= 1
    text = F.coalesce("text", F.lit(""))
    want = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", F.length(F.encode(text, "UTF-8")) + 1, F.crc32(text))
    assert {tuple(r) for r in got.select("doc_id", "size", "text_crc32").collect()} == {tuple(r) for r in want.collect()}
