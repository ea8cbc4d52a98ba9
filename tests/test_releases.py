"""Splits that last, datasets that change together and monthly releases."""

import datetime
import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sftloom.plans import releases
from sftloom.sources import versions
from sftloom.sources.split_ledger import add_to_splits


def test_three_extensions_move_no_record(spark, scratch):
    seen = {}
    for load, (begin, end) in enumerate([(0, 1000), (500, 1500), (0, 1501), (2000, 2400)]):
        ledger = add_to_splits(spark.range(begin, end).toDF("record_id"), f"{scratch}/splits", str(load))
        found = {r.record_id: r.split for r in ledger.collect()}
        assert found.items() >= seen.items()
        new = [s for i, s in found.items() if i not in seen]
        assert Counter(new)["eval"] == math.ceil(0.1 * len(new))
        seen = found
    assert len(seen) == 1901
    # A load that is run again changes nothing.
    again = add_to_splits(spark.range(500, 1500).toDF("record_id"), f"{scratch}/splits", "1")
    assert {r.record_id: r.split for r in again.collect()} == seen


def test_readers_see_both_splits_of_one_version(spark, scratch, monkeypatch):
    def dataset(name):
        return spark.createDataFrame([("train", f"{name} train"), ("eval", f"{name} eval")], "split string, text string")

    versions.write_version(dataset("old"), scratch, "1")

    def stop(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as m:
        m.setattr(versions, "commit_version", stop)
        with pytest.raises(KeyboardInterrupt):
            versions.write_version(dataset("new"), scratch, "2")
    assert {r.text for r in versions.read_version(spark, scratch).collect()} == {"old train", "old eval"}
    versions.write_version(dataset("new"), scratch, "2")
    assert {r.text for r in versions.read_version(spark, scratch).collect()} == {"new train", "new eval"}
    assert {r.text for r in versions.read_version(spark, scratch, "1").collect()} == {"old train", "old eval"}


def datasets_by_loop(rows):
    """For each month, the examples of all records as they stood at its end."""
    rows = sorted(rows, key=lambda r: (r["ingested_at"], r["record_json"].encode()))
    current, out = {}, {}
    for r in rows:
        whole = r["question"] is not None and r["response"] is not None
        current[r["record_id"]] = f"<s>[INST] {r['question']} [/INST] {r['response']} </s>" if whole else None
        out[r["ingested_at"].date().replace(day=1)] = {i: t for i, t in current.items() if t is not None}
    return out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_releases_add_up_to_each_months_dataset(spark, data_root, scratch, monkeypatch, which):
    tables = f"{data_root}/{which}"
    rows = pq.read_table(f"{tables}/qa_records.parquet", columns=["record_id", "ingested_at", "record_json", "question", "response"]).to_pylist()
    publish, calls = releases.publish_release, []

    def stop_at_the_third(*args):
        calls.append(args)
        if len(calls) == 3:
            raise KeyboardInterrupt
        publish(*args)

    with monkeypatch.context() as m:
        m.setattr(releases, "publish_release", stop_at_the_third)
        with pytest.raises(KeyboardInterrupt):
            releases.release_dataset_monthly(spark, tables, scratch)
    changes = releases.release_dataset_monthly(spark, tables, scratch).collect()
    want, held, splits = datasets_by_loop(rows), {}, {}
    assert {c.release for c in changes} <= set(want)
    for month in sorted(want):
        for c in (c for c in changes if c.release == month):
            assert (c.action == "add") == (c.record_id not in held) and (c.action == "remove") == (c.text is None)
            assert splits.setdefault(c.record_id, c.split) == c.split and held.get(c.record_id) != c.text
            held[c.record_id] = c.text
            if c.text is None:
                del held[c.record_id]
        assert held == want[month]
        written = versions.read_version(spark, scratch, month.isoformat()).collect()
        assert Counter((r.split, r.text) for r in written) == Counter((splits[i], t) for i, t in held.items())
    first = Counter()
    for month in {r["record_id"]: r["ingested_at"].date().replace(day=1) for r in sorted(rows, key=lambda r: r["ingested_at"], reverse=True)}.values():
        first[month] += 1
    ledger = spark.read.parquet(f"{scratch}/splits").where("split = 'eval'").groupBy("load").count().collect()
    assert {datetime.date.fromisoformat(str(r["load"])): r["count"] for r in ledger} == {m: math.ceil(0.1 * n) for m, n in first.items()}
