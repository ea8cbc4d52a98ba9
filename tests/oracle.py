"""Comparison of a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

import math
from collections import Counter

import duckdb

TABLES = ["qa_records", "runs", "train_log", "token_seqs", "eval_scores", "prompts", "generations", "record_outputs", "vocab"]


# DuckDB result types and the Spark types they stand for.
TYPES = {"BIGINT": "bigint", "INTEGER": "int", "VARCHAR": "string", "DOUBLE": "double", "BOOLEAN": "boolean",
         "TIMESTAMP WITH TIME ZONE": "timestamp", "INTEGER[]": "array<int>", "VARCHAR[]": "array<string>",
         "BIGINT[]": "array<bigint>"}


def duck(tables_dir, sql, with_types=False):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.sql(sql)
    cols, types = rel.columns, [str(t) for t in rel.types]
    rows = rel.fetchall()
    return (cols, rows, types) if with_types else (cols, rows)


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tzinfo") and v is not None and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def rows_of(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def assert_same(df, tables_dir, sql):
    cols, expected, types = duck(tables_dir, sql, with_types=True)
    assert list(df.columns) == cols, (df.columns, cols)
    spark_types = [f.dataType.simpleString() for f in df.schema.fields]
    assert [TYPES.get(t, t) for t in types] == spark_types, (types, spark_types)
    got = Counter(rows_of(df))
    want = Counter(tuple(_norm(x) for x in r) for r in expected)
    missing = list((want - got).elements())
    extra = list((got - want).elements())
    # Rows equal up to floating-point summation order still match.
    for row in list(missing):
        match = next((e for e in extra if _close(row, e)), None)
        if match is not None:
            missing.remove(row)
            extra.remove(match)
    assert not missing and not extra, f"missing {missing[:3]} extra {extra[:3]}"


def _close(a, b):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b
