"""Values of exact-case keys inside a JSON object held as text.

Keys are parsed into a struct with exactly the requested field names, so key
case and white space matter, only those fields are materialized, and a key
repeated inside one object takes its last value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType


def _c(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _unique(keys: Sequence[str]) -> list[str]:
    return list(dict.fromkeys(keys))


def json_fields(json_text, keys: Sequence[str]) -> Column:
    """A struct of the values under ``keys``: strings unescaped, other values as JSON text, null when absent."""
    schema = StructType([StructField(k, StringType()) for k in _unique(keys)])
    return F.from_json(_c(json_text), schema)


def json_value(json_text, key: str) -> Column:
    """Value under exactly ``key``; null when absent or JSON null."""
    return json_fields(json_text, [key])[key]


def json_variants(json_text, keys: Sequence[str]) -> Column:
    """A struct of the values under ``keys`` as variants, keeping their JSON types."""
    schema = StructType([StructField(k, VariantType()) for k in _unique(keys)])
    return F.from_json(_c(json_text), schema)


def variant_json_type(value: Column) -> Column:
    """'string', 'number', 'boolean', 'array', 'object' or 'null' for a variant; null for an absent value."""
    kind = F.upper(F.schema_of_variant(value))
    return (F.when(value.isNull(), F.lit(None).cast("string"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind == "STRING", F.lit("string"))
            .when(kind == "BOOLEAN", F.lit("boolean"))
            .when(kind.startswith("ARRAY"), F.lit("array"))
            .when(kind.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lit("number")))


def json_type(json_text, key: str) -> Column:
    """JSON type of the value under ``key``; null when the key is absent."""
    return variant_json_type(json_variants(json_text, [key])[key])
