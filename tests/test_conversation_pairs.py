"""The preparation over question/answer pairs built from conversations, with a two-column id."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sftloom.operators.ordering import train_eval_split
from sftloom.operators.records import drop_incomplete
from sftloom.plans.prepare import prepare_examples
from sftloom.sources.tables import read_table

# Raw pairs, eval rows before the filter, rejected, train written, eval written.
GOLDEN = {"sf0.001": (48, 5, 14, 30, 4), "sf0.01": (279, 28, 46, 212, 21), "sf0.1": (2587, 259, 466, 1907, 214)}


def pairs(spark, tables):
    conv = read_table(spark, tables, "conversations")
    w = Window.partitionBy("conv_id").orderBy("turn")
    reply = F.when(F.lead("role").over(w) == "assistant", F.lead("text").over(w))
    return conv.select("conv_id", "turn", "role", F.col("text").alias("question"), reply.alias("response")) \
               .where(F.col("role") == "user").drop("role")


@pytest.mark.parametrize("scale", sorted(GOLDEN))
def test_golden_counts(spark, data_root, scale):
    raw = pairs(spark, f"{data_root}/{scale}")
    split = train_eval_split(raw, ["conv_id", "turn"])
    examples = prepare_examples(raw, ["conv_id", "turn"])
    n_raw = raw.count()
    n_eval_raw = split.where("split = 'eval'").count()
    kept = drop_incomplete(split).count()
    written = {r.split: r["count"] for r in examples.groupBy("split").count().collect()}
    assert (n_raw, n_eval_raw, n_raw - kept, written["train"], written["eval"]) == GOLDEN[scale]


def test_token_totals_with_the_byte_level_tokenizer(spark, data_root):
    from sftloom.operators.tokenizer import default_tokenizer_spec, tokenize

    examples = prepare_examples(pairs(spark, f"{data_root}/sf0.1"), ["conv_id", "turn"])
    n = F.col("n_tokens")
    r = tokenize(examples, "text", default_tokenizer_spec()).agg(
        F.sum(n).alias("total"), F.min(n).alias("lo"), F.max(n).alias("hi"),
        F.count_if(n > 512).alias("over_512"), F.count_if(n > 1024).alias("over_1024")).first()
    assert (r.total, r.lo, r.hi, r.over_512, r.over_1024) == (1001294, 73, 1058, 895, 2)
