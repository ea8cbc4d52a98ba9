"""JSON-array files cut at every possible place. All records are made up for the tests."""

import json
import os
import random

import pytest

from sftloom.sources.json_arrays import read_json_array


@pytest.fixture()
def small_blocks(spark):
    """Cuts files into blocks of a given size."""
    keys = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = [spark.conf.get(k) for k in keys]

    def cut(n_bytes):
        spark.conf.set(keys[0], f"{n_bytes}b")
        spark.conf.set(keys[1], "0")

    yield cut
    for k, v in zip(keys, before):
        spark.conf.set(k, v)


def odd_records(n):
    rng = random.Random(7)
    texts = ["}", '"}', "{[", "]", "\\", '\\"}', "é}😀", "line\nbreak", "", "}{" * 40, '"},{"Question":"no"}]', "plain words"]
    return [{} if i % 17 == 5 else {"Question": rng.choice(texts) + str(i), "Response": rng.choice([None, 7, True, [1, {"a": "}"}], {"b": [{}]}, *texts]),
                                    "extra": [{"deep": {"er": rng.choice(texts)}}]} for i in range(n)]


@pytest.mark.parametrize("n_bytes, indent", [(17, None), (90, 2), (10 ** 8, None)])
def test_elements_do_not_depend_on_where_files_are_cut(spark, scratch, small_blocks, n_bytes, indent):
    records = {"a.json": odd_records(24), "name with +%20 é.json": odd_records(2), "none.json": []}
    for name, found in records.items():
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(" \n" + json.dumps(found, ensure_ascii=name == "none.json", indent=indent) + "\n")
    small_blocks(n_bytes)
    got = read_json_array(spark, scratch, raw=True, out_dir=f"{scratch}/out").collect()
    assert {(r.src_file, r.idx): json.loads(r.json) for r in got} == {(n, i): e for n, found in records.items() for i, e in enumerate(found)}
    assert len(got) == 26


def test_many_tasks_share_one_large_array(spark, scratch, small_blocks):
    path = os.path.join(scratch, "large.json")
    with open(path, "w", encoding="utf-8") as f:
        json.dump([{"Question": f"q{i}", "Response": "x" * 200} for i in range(20_000)], f)
    small_blocks(200_000)
    got = read_json_array(spark, path, out_dir=f"{scratch}/out")
    assert spark.read.parquet(f"{scratch}/out/blocks").count() > 20
    assert got.where("question = concat('q', idx) and length(response) = 200").count() == got.count() == 20_000


# Deliberately malformed files.
@pytest.mark.parametrize("text", ["", '[{"a": 1}', '[{"a": 1},]', '[,{"a": 1}]', '[{"a": 1} {"b": 2}]', '[{"a": "x}]', '[{"a": [1}]}]', '[{"a": 1}]}', '[{"a": tru}]',
                                  '[{"a": 1}], [{"b": 2}]', '[[{"a": 1}]]', '{"a": [{"b": 1}]}', '["{}", {"a": 1}]'])
def test_malformed_files_fail_where_they_are_cut(spark, scratch, small_blocks, text):
    for name, content in (("bad.json", text), ("good.json", '[{"Question": "q"}]')):
        with open(os.path.join(scratch, name), "w", encoding="utf-8") as f:
            f.write(content)
    small_blocks(7)
    with pytest.raises(Exception, match="JSON|MALFORMED"):
        read_json_array(spark, f"{scratch}/*.json", raw=True).collect()
