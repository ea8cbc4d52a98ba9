"""Train, eval and test sets that share no text."""

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from sftloom.plans import unseen
from sftloom.sources.json_files import read_jsonl_splits


def check(rows, records):
    """Rows of (record_id, group_id, split) against a plain search over (id, question, response)."""
    root = {r[0]: r[0] for r in records}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    seen = {}
    for i, *texts in records:
        for field, text in enumerate(texts):
            plain = re.sub("[ \t\r\n]+", " ", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")).strip(" ")
            if plain:
                a, b = find(i), find(seen.setdefault((field, plain), i))
                root[max(a, b)] = min(a, b)
    assert {r[0]: r[1] for r in rows} == {i: find(i) for i in root}
    splits, sizes = defaultdict(set), Counter(r[1] for r in rows)
    for _, group, split in rows:
        splits[group].add(split)
    assert all(len(s) == 1 for s in splits.values())
    counts, limit = Counter(r[2] for r in rows), math.ceil(0.1 * len(rows))
    smallest = min(sizes[g] for g, s in splits.items() if s == {"train"})
    for split in ("eval", "test"):
        assert counts[split] <= limit < counts[split] + smallest


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_no_text_stands_in_two_splits(spark, data_root, scratch, which):
    tables = f"{data_root}/{which}"
    got = unseen.prepare_unseen_test_set(spark, tables, out_dir=scratch).collect()
    newest = {}
    for r in pq.read_table(f"{tables}/qa_records.parquet", columns=["record_id", "ingested_at", "record_json", "question", "response"]).to_pylist():
        newest[r["record_id"]] = max(newest.get(r["record_id"], ()), (r["ingested_at"], r["record_json"].encode(), r["question"], r["response"]), key=lambda v: v[:2])
    check([tuple(r)[:3] for r in got], [(i, v[2], v[3]) for i, v in newest.items()])
    assert all(r.text == (None if None in newest[r.record_id][2:] else "<s>[INST] {} [/INST] {} </s>".format(*newest[r.record_id][2:])) for r in got)
    written = read_jsonl_splits(spark, {s: f"{scratch}/{s}.jsonl" for s in ("train", "eval", "test")}, "text string")
    assert Counter(map(tuple, written.collect())) == Counter((r.text, r.split) for r in got if r.text is not None)


def test_large_groups_stay_whole(spark):
    # Made-up records: a third share one question, some form chains, and groups of several sizes follow.
    records = [(i, "Same  question?" if i % 2 else " same QUESTION?\n", f"r{i}") for i in range(300)]
    records += [(300 + i, f"q{i // 2}", f"a{(i + 1) // 2}") for i in range(40)]
    records += [(400 + i, f"long {i // 7}", None) for i in range(210)] + [(700 + i, None, " ") for i in range(350)]
    groups = unseen.group_records(spark.createDataFrame(records, "record_id long, question string, response string"))
    check([tuple(r) for r in unseen.split_groups(groups, {"eval": 0.1, "test": 0.1}).collect()], records)


def test_train_may_not_be_empty(spark):
    with pytest.raises(ValueError, match="train split would be empty"):
        unseen.split_groups(spark.createDataFrame([(1, 1), (2, 2)], "record_id long, group_id long"), {"eval": 0.1, "test": 0.1})
