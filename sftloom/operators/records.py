"""Operators on raw question/answer records: projection, completeness, key checks and profiles.

Keys are case-sensitive throughout: ``question`` is not ``Question``. Empty and
blank strings are values, never missing; nothing is trimmed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sftloom.functions.json_values import json_fields, json_value, json_variants, variant_json_type

BLANK_CHARS = " \t\n\r"
_BLANK_RE = "\\A[ \\t\\n\\r]+\\z"
_EDGE_RE = "\\A[ \\t\\n\\r]|[ \\t\\n\\r]\\z"


def select_qa(df: DataFrame, question_key: str = "Question", answer_key: str = "Response",
              json_col: str = "record_json", keep: Sequence[str] = ("record_id",)) -> DataFrame:
    """Projects the values under exactly ``question_key`` and ``answer_key`` as ``question, answer``.

    Values are read from the record's JSON text: strings unescaped and unchanged,
    numbers, booleans, lists and objects as JSON text, absent keys and JSON nulls as null.
    """
    if question_key != answer_key and question_key.lower() == answer_key.lower():
        # One struct cannot hold two fields whose names differ only in case.
        question, answer = json_value(json_col, question_key), json_value(json_col, answer_key)
    else:
        fields = json_fields(json_col, [question_key, answer_key])
        question, answer = fields[question_key], fields[answer_key]
    return df.select(*keep, question.alias("question"), answer.alias("answer"))


def is_complete(question: str = "question", answer: str = "response"):
    """True when both the question and the answer are non-null."""
    return F.col(question).isNotNull() & F.col(answer).isNotNull()


def drop_incomplete(df: DataFrame, question: str = "question", answer: str = "response") -> DataFrame:
    """Keeps rows whose question and answer are both non-null; empty and blank strings stay."""
    return df.where(is_complete(question, answer))


def rejection_reason(question: str = "question", answer: str = "response"):
    """'missing_both', 'missing_question' or 'missing_answer'; null for a complete record."""
    q, a = F.col(question).isNull(), F.col(answer).isNull()
    return (F.when(q & a, F.lit("missing_both"))
            .when(q, F.lit("missing_question"))
            .when(a, F.lit("missing_answer")))


def rejected_records(df: DataFrame, question: str = "question", answer: str = "response",
                     keep: Sequence[str] = ("record_id", "src_file", "pos", "record_keys")) -> DataFrame:
    """The complement of :func:`drop_incomplete`, with ``reason``."""
    return df.where(~is_complete(question, answer)).select(*keep, rejection_reason(question, answer).alias("reason"))


def check_record_keys(df: DataFrame, required: Sequence[str] = ("Question", "Response"),
                      keys_col: str = "record_keys") -> DataFrame:
    """Which keys the records carry and how many lack each required key; never fails.

    One row per key seen in any record plus each required key:
    ``key, required, n_present, n_records, n_missing`` (``n_missing`` only for
    required keys). One pass: every record contributes one total marker plus its
    distinct keys, aggregated per key with map-side combining.
    """
    marker = F.struct(F.lit(True).alias("total"), F.lit(None).cast("string").alias("key"))
    keys = F.transform(F.array_distinct(F.coalesce(F.col(keys_col), F.array().cast("array<string>"))),
                       lambda k: F.struct(F.lit(False).alias("total"), k.alias("key")))
    entries = df.select(F.explode(F.concat(F.array(marker), keys)).alias("e")).select("e.total", "e.key")
    counted = entries.groupBy("total", "key").agg(F.count(F.lit(1)).alias("n"))
    req = df.sparkSession.createDataFrame([(k,) for k in required], "key string")
    total = counted.where("total").select(F.col("n").alias("n_records"))  # one row, or none without records
    found = counted.where(~F.col("total")).select("key", F.col("n").alias("n_present"))
    out = found.join(req.withColumn("required", F.lit(True)), "key", "full").join(F.broadcast(total), F.lit(True), "left")
    n_records = F.coalesce("n_records", F.lit(0)).cast("long")
    required_flag = F.coalesce(F.col("required"), F.lit(False))
    n_present = F.coalesce(F.col("n_present"), F.lit(0)).cast("long")
    return out.select(
        "key", required_flag.alias("required"), n_present.alias("n_present"), n_records.alias("n_records"),
        F.when(required_flag, n_records - n_present).cast("long").alias("n_missing"))


def record_field_profile(df: DataFrame, columns: Sequence[str] = ("question", "response", "reasoning", "record_json")) -> DataFrame:
    """Nulls, empty, blank and edge-white-space values and lengths of text columns.

    All measures of all columns come from one aggregation pass, whose single row
    is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("n_rows")]
    for c in columns:
        v = F.col(c)
        blank = v.rlike(_BLANK_RE)
        aggs += [
            F.count_if(v.isNull()).alias(f"{c}__n_null"),
            F.count_if(v == "").alias(f"{c}__n_empty"),
            F.count_if(blank).alias(f"{c}__n_blank"),
            F.count_if((v != "") & ~blank & v.rlike(_EDGE_RE)).alias(f"{c}__n_edge_space"),
            F.max(F.char_length(v)).cast("long").alias(f"{c}__max_chars"),
            F.sum(F.char_length(v)).cast("long").alias(f"{c}__total_chars"),
        ]
    one = df.agg(*aggs)
    measures = ["n_null", "n_empty", "n_blank", "n_edge_space", "max_chars", "total_chars"]
    rows = F.array(*[F.struct(F.lit(c).alias("column"), F.col("n_rows"),
                              *[F.col(f"{c}__{m}").cast("long").alias(m) for m in measures]) for c in columns])
    return one.select(F.inline(rows))


def nonstring_values(df: DataFrame, keys: Sequence[str] = ("Question", "Response", "Reasoning"),
                     json_col: str = "record_json") -> DataFrame:
    """Rows ``record_id, key, json_type`` for values that are present but neither a JSON string nor null."""
    parsed = df.select("record_id", json_variants(json_col, keys).alias("_v"), json_fields(json_col, keys).alias("_t"))

    def json_type(key: str) -> Column:
        # An object that repeats a key inside has no variant, but its text shows what it is.
        first = F.substring(F.col("_t")[key], 1, 1)
        unread = F.when(F.col("_v")[key].isNull(), F.when(first == "{", F.lit("object")).when(first == "[", F.lit("array")))
        return F.coalesce(variant_json_type(F.col("_v")[key]), unread)

    typed = F.array(*[F.struct(F.lit(k).alias("key"), json_type(k).alias("json_type")) for k in keys])
    return (parsed.select("record_id", F.inline(typed))
              .where(F.col("json_type").isin("number", "boolean", "array", "object")))


def source_file_quality(current: DataFrame) -> DataFrame:
    """Per ``src_file``: current records, complete ones, each rejection reason, empty and reloaded elements.

    ``current`` is :func:`~sftloom.operators.latest.current_records` with load stats.
    """
    q, a = F.col("question").isNull(), F.col("response").isNull()
    return current.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(~q & ~a).alias("n_kept"),
        F.count_if(q & ~a).alias("n_missing_question"),
        F.count_if(~q & a).alias("n_missing_answer"),
        F.count_if(q & a).alias("n_missing_both"),
        F.count_if(F.size("record_keys") == 0).alias("n_empty"),
        F.count_if(F.col("n_loads") > 1).alias("n_reloaded"))


def _digest(df: DataFrame, c: str):
    """SHA-256 of a field (arrays through their JSON text); equal exactly when the values are equal, null for null."""
    col = F.col(c)
    is_array = df.schema[c].dataType.typeName() == "array"
    return F.sha2(F.to_json(col) if is_array else col.cast("string"), 256)


def reload_changes(qa: DataFrame, fields: Sequence[str] = ("question", "response", "reasoning", "record_keys")) -> DataFrame:
    """Change feed of reloads: per consecutive pair of distinct loads of a record, the fields that changed.

    Loads are ordered by ``ingested_at`` then ``record_json``; nulls equal only
    nulls. Fields are compared through SHA-256 digests, so the shuffle carries
    digests instead of the long texts. The window is per ``record_id``, whose
    loads are few.
    """
    digests = qa.select("record_id", "ingested_at", "record_json", "src_file", "pos",
                        *[_digest(qa, f).alias(f) for f in fields])
    distinct = digests.dropDuplicates()
    w = Window.partitionBy("record_id").orderBy("ingested_at", "record_json")
    prev = distinct.select("record_id", "ingested_at",
                           F.lag("ingested_at").over(w).alias("prev_ingested_at"),
                           F.row_number().over(w).alias("_n"),
                           *[F.col(f) for f in fields],
                           *[F.lag(f).over(w).alias(f"_prev_{f}") for f in fields])
    changed = F.filter(F.array(*[F.when(~F.col(f).eqNullSafe(F.col(f"_prev_{f}")), F.lit(f)) for f in fields]),
                       lambda x: x.isNotNull())
    return (prev.where(F.col("_n") > 1)
                .select("record_id", "prev_ingested_at", "ingested_at", changed.alias("changed"))
                .where(F.size("changed") > 0))


def repeated_questions(current: DataFrame) -> DataFrame:
    """Question texts held by two or more current records, compared exactly, with their distinct answers."""
    return (current.where(F.col("question").isNotNull())
                   .groupBy("question")
                   .agg(F.count(F.lit(1)).alias("n_records"),
                        F.count_distinct(F.sha2("response", 256)).alias("n_distinct_responses"),
                        F.min("record_id").alias("min_record_id"))
                   .where(F.col("n_records") >= 2))


def approx_distinct_questions(current: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Per ``src_file``: exact record count and a HyperLogLog estimate of distinct questions.

    Each group keeps a fixed-size sketch, so memory does not grow with the data.
    The estimate is capped by the exact count.
    """
    return (current.where(F.col("question").isNotNull())
                   .groupBy("src_file")
                   .agg(F.count(F.lit(1)).alias("n_records"),
                        F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64("question"), F.lit(sketch_bits))).alias("_approx"))
                   .select("src_file", "n_records",
                           F.least(F.col("_approx"), F.col("n_records")).cast("long").alias("approx_distinct")))
