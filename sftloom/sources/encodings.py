"""A store of encoded texts, so that a dataset that changed a little is not tokenized anew."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sftloom.operators.tokenizer import TokenizerSpec, tokenize
from sftloom.sources.tables import exists


def encode_with_store(df: DataFrame, text_col: str, spec: TokenizerSpec, store: str, add_eos: bool = False) -> DataFrame:
    """Adds ``input_ids`` and ``n_tokens`` like :func:`~sftloom.operators.tokenizer.tokenize`; null text gives null ids.

    Only texts that ``store`` lacks are tokenized, each distinct one once, and then kept there under their hash. Each
    tokenizer file name has a folder of its own in the store, with and without end-of-sequence. A run that stopped
    leaves whole encodings or none.
    """
    spark = df.sparkSession
    folder = f"{store}/{os.path.basename(spec.path)}{'-eos' if add_eos else ''}"
    keyed = df.withColumn("_text_hash", F.sha2(text_col, 256))
    texts = keyed.where(F.col("_text_hash").isNotNull()).select("_text_hash", F.col(text_col).alias("text"))
    if exists(spark, folder):
        texts = texts.join(spark.read.schema("_text_hash string").parquet(f"{folder}/*"), "_text_hash", "left_anti")
    encoded = tokenize(texts.dropDuplicates(["_text_hash"]), "text", spec, add_eos).select("_text_hash", "input_ids", "n_tokens")
    encoded.write.parquet(f"{folder}/{uuid.uuid4().hex}")
    # Two runs at a time may have kept the same text.
    known = spark.read.parquet(f"{folder}/*").dropDuplicates(["_text_hash"])
    return keyed.join(known, "_text_hash", "left").drop("_text_hash")
