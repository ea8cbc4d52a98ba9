"""Tokenizer calls as Arrow-batched iterator UDFs.

A tokenizer is described by a small picklable :class:`TokenizerSpec`; each
Python worker loads it once and encodes or decodes whole Arrow batches with the
library's batch calls.
"""

from __future__ import annotations

import os
import sys

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# UDF closures built here carry this module's code, so workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LOADED: dict = {}
CHARS_AT_ONCE = 1 << 18


@dataclass(frozen=True)
class TokenizerSpec:
    """A tokenizer file (``tokenizers`` JSON format) with its end-of-sequence and optional padding ids."""

    path: str
    eos_id: int
    pad_id: int | None = None

    def load(self):
        if TaskContext.get():
            # A task has one core. A thread for each core of the machine would keep memory of its own, more with every text.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tok = _LOADED.get(self.path)
        if tok is None:
            from tokenizers import Tokenizer

            tok = Tokenizer.from_file(self.path)
            _LOADED[self.path] = tok
        return tok

    @property
    def padding_id(self) -> int:
        """Padding falls back to end-of-sequence when the tokenizer has no pad token."""
        return self.eos_id if self.pad_id is None else self.pad_id


def default_tokenizer_spec(name: str = "byte_bpe_50k.json", eos_token: str = "<|endoftext|>") -> TokenizerSpec:
    """A byte-level BPE tokenizer from the folder in ``TOKENIZER_DIR``, which executors must be able to read."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise RuntimeError("no tokenizer given and TOKENIZER_DIR is not set")
    spec = TokenizerSpec(os.path.join(folder, name), eos_id=-1)
    return replace(spec, eos_id=int(spec.load().token_to_id(eos_token)))


def encode_groups(spec: TokenizerSpec, texts, add_eos: bool = False) -> Iterator[list]:
    """Token ids of the texts in order, a group of neighbours at a time; None stays None.

    The tokenizer keeps over a hundred bytes for each token until its group is done, so a group holds about
    ``CHARS_AT_ONCE`` characters, or one longer text.
    """
    tok = spec.load()
    end = [spec.eos_id] if add_eos else []
    begin = held = 0
    for i, text in enumerate(texts, 1):
        held += len(text or "") + 1
        if held < CHARS_AT_ONCE and i < len(texts):
            continue
        group, begin, held = texts[begin:i], i, 0
        encoded = iter(tok.encode_batch([t for t in group if t is not None], add_special_tokens=False))
        yield [None if t is None else np.array(next(encoded).ids + end, np.int32) for t in group]


def encode_texts(spec: TokenizerSpec, texts, add_eos: bool = False) -> list:
    """Token ids of each text with the spec's tokenizer; None stays None."""
    return [None if ids is None else ids.tolist() for group in encode_groups(spec, texts, add_eos) for ids in group]


def tokenize(df: DataFrame, text_col: str, spec: TokenizerSpec, add_eos: bool = False,
             out: str = "input_ids") -> DataFrame:
    """Adds ``out`` (token ids) and ``n_tokens``; null text gives null ids."""

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            for group in encode_groups(spec, s.tolist(), add_eos):
                yield pd.Series(group, dtype=object)

    return df.withColumn(out, encode(F.col(text_col))).withColumn("n_tokens", F.size(out).cast("int")).withColumn(
        "n_tokens", F.when(F.col(out).isNotNull(), F.col("n_tokens")))


def decode_ids(spec: TokenizerSpec, cells, skip_special_tokens: bool = True) -> list:
    """Text of each id list with the spec's tokenizer; None stays None."""
    tok = spec.load()
    idx = [i for i, c in enumerate(cells) if c is not None]
    out: list = [None] * len(cells)
    if idx:
        texts = tok.decode_batch([list(map(int, cells[i])) for i in idx], skip_special_tokens=skip_special_tokens)
        for i, t in zip(idx, texts):
            out[i] = t
    return out


def decode_tokens(df: DataFrame, ids_col: str, spec: TokenizerSpec, skip_special_tokens: bool = True,
                  out: str = "text") -> DataFrame:
    """Adds ``out``: the ids decoded back to text, special tokens dropped, nothing trimmed."""

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for s in batches:
            yield pd.Series(decode_ids(spec, s.tolist(), skip_special_tokens), dtype=object)

    return df.withColumn(out, decode(F.col(ids_col)))
