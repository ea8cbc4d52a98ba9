"""Byte-level byte-pair encoding of whole texts, and decoding.

Texts are split into words by the usual byte-level pattern. Only distinct words are encoded: their byte arrays
are folded by ranked merges, all words at once, the lowest-ranked pair of each word first. Every text then takes
its words' ids from that dictionary, which a Python worker keeps between batches within a size bound. Decoding
concatenates the bytes of the pieces. Token ids are stored packed, four little-endian bytes each, which
``numpy.frombuffer(ids, "<u4")`` reads.

The rank file has one token a line: its bytes in base64 and its rank, which is its id.

Defined results for unusual rows: null and empty texts have no ids and decode to no bytes; repeated rows are
encoded each; very long words are merged one by one through a heap, in time that grows little faster than
their length.
"""

from __future__ import annotations

import base64
import heapq
import os
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import words
from sftloom.sources.tables import read_table

OTHER, LETTER, NUMBER, SPACE = range(4)

# Code points of the Unicode property White_Space.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# What may follow an apostrophe as a word of its own.
CONTRACTIONS = [b"s", b"t", b"re", b"ve", b"m", b"ll", b"d"]

MAX_CACHED_WORDS = 600_000
LONG_WORD = 200


@lru_cache(maxsize=1)
def _character_kinds() -> np.ndarray:
    kinds = np.array([{"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def split_pieces(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Start byte of every word: runs of letters, numbers or other signs, each with one space before it if there
    is one, contractions after an apostrophe, and white space that nothing takes."""
    n = len(data)
    kinds = _character_kinds()
    kind = kinds[data]
    lead = np.flatnonzero(data >= 0xC0)
    if len(lead):
        padded = np.append(data, np.zeros(3, np.uint8)).astype(np.int64)
        a, b, c, d = (padded[lead + i] for i in range(4))
        two, three = ((a & 31) << 6) | (b & 63), ((a & 15) << 12) | ((b & 63) << 6) | (c & 63)
        four = ((a & 7) << 18) | ((b & 63) << 12) | ((c & 63) << 6) | (d & 63)
        code = np.where(a < 0xE0, two, np.where(a < 0xF0, three, four))
        found = kinds[np.minimum(code, 0x10FFFF)]
        kind[lead] = found
        for i, least in ((1, 0xC0), (2, 0xE0), (3, 0xF0)):
            long = (a >= least) & (lead + i < n)
            kind[lead[long] + i] = found[long]
    begins = np.zeros(n + 1, bool)
    begins[1:n] = kind[1:] != kind[:-1]
    begins[offsets] = True
    # The end of each run of white space that a word of the same text follows.
    text_start = np.zeros(n + 1, bool)
    text_start[offsets] = True
    after = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~text_start[1:n]) + 1
    joined = data[after - 1] == 32
    begins[after[joined]] = False
    last = after - 1
    while len(inner := np.flatnonzero((data[last] & 0xC0) == 0x80)):
        last[inner] -= 1
    begins[last] = True
    quote = np.flatnonzero((data == 39) & begins[:n])
    stop = offsets[np.searchsorted(offsets, quote, side="right")] if len(quote) else quote
    for tail in CONTRACTIONS:
        fits = quote + len(tail) < stop
        at, end = quote[fits], stop[fits]
        same = np.ones(len(at), bool)
        for i, byte in enumerate(tail):
            same &= data[at + 1 + i] == byte
        begins[at[same] + 1] = False
        begins[at[same] + 1 + len(tail)] = True
    return np.flatnonzero(begins[:n])


def gather_ranges(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The ranges of ``values``, one after another."""
    before = np.cumsum(length) - length
    return values[np.repeat(start - before, length) + np.arange(int(length.sum()))]


class WordDictionary:
    """Token ids of distinct words, found by word hash; forgets all but the first entries when it is full."""

    def __init__(self, encode: Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._keys, self._start, self._length = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        self._ids = np.empty(0, np.uint32)

    def add(self, keys: np.ndarray, ids: np.ndarray, length: np.ndarray) -> None:
        start = np.cumsum(length) - length + len(self._ids)
        keys = np.append(self._keys, keys)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ids = keys[order], np.append(self._ids, ids.astype(np.uint32))
        self._start, self._length = np.append(self._start, start)[order], np.append(self._length, length)[order]

    def lookup(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in order, and how many each word has."""
        numbers, distinct = pd.factorize(words.hash_words(data, starts, ends))
        if len(self._keys) > MAX_CACHED_WORDS:
            kept = np.flatnonzero(self._start < self._first_ids)
            self._keys, self._start, self._length = self._keys[kept], self._start[kept], self._length[kept]
            self._ids = self._ids[:self._first_ids]
        at = np.minimum(np.searchsorted(self._keys, distinct), max(len(self._keys) - 1, 0))
        new = np.flatnonzero(self._keys[at] != distinct) if len(self._keys) else np.arange(len(distinct))
        if len(new):
            example = np.empty(len(distinct), np.int64)
            example[numbers] = np.arange(len(numbers))
            self.add(distinct[new], *self._encode(data, starts[example[new]], ends[example[new]]))
            at = np.searchsorted(self._keys, distinct)
        at = at[numbers]
        return gather_ranges(self._ids, self._start[at], self._length[at]), self._length[at]

    def keep_for_good(self) -> None:
        """What is in the dictionary now stays when it is emptied."""
        self._first_ids = len(self._ids)

    _first_ids = 0


class RankedMerges:
    """The token pieces and pair ranks of one rank file."""

    def __init__(self, rank_file: str):
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(piece): int(rank) for piece, rank in (line.split() for line in lines if line.strip())}
        self.pieces = ranks
        size = max(ranks.values()) + 1
        by_id = [b""] * size
        for piece, rank in ranks.items():
            by_id[rank] = piece
        self.piece_length = np.array([len(p) for p in by_id], np.int64)
        self.piece_start = np.cumsum(self.piece_length) - self.piece_length
        self.piece_bytes = np.frombuffer(b"".join(by_id), np.uint8)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.pairs = {(ranks[p[:i]], ranks[p[i:]]): rank for p, rank in ranks.items()
                      for i in range(1, len(p)) if p[:i] in ranks and p[i:] in ranks}
        self._size = size
        self._pair_index = pd.Index(np.array([a * size + b for a, b in self.pairs], np.int64))
        self._pair_ranks = np.append(np.fromiter(self.pairs.values(), np.int64), size)  # the last: no such pair
        self.dictionary = WordDictionary(self.encode_words)
        self.dictionary.add(words.hash_words(self.piece_bytes, self.piece_start, self.piece_start + self.piece_length),
                            np.arange(size), np.ones(size, np.int64))
        self.dictionary.keep_for_good()

    def _merge_long(self, tokens: list[int]) -> list[int]:
        """Merges of one word: the lowest rank first, and of equal ranks the leftmost."""
        right, left = list(range(1, len(tokens) + 1)), list(range(-1, len(tokens) - 1))
        heap = [(rank, i, a, b) for i, (a, b) in enumerate(zip(tokens, tokens[1:])) if (rank := self.pairs.get((a, b))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if tokens[i] != a or j >= len(tokens) or tokens[j] != b:
                continue  # one of the two has been merged since
            tokens[i], tokens[j], right[i] = rank, -1, right[j]
            if right[i] < len(tokens):
                left[right[i]] = i
            for x, y in ((left[i], i), (i, right[i])):
                if x >= 0 and y < len(tokens) and (r := self.pairs.get((tokens[x], tokens[y]))) is not None:
                    heapq.heappush(heap, (r, x, tokens[x], tokens[y]))
        return [t for t in tokens if t >= 0]

    def encode_words(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all given words in order, and how many each has."""
        length = ends - starts
        done: list[tuple[np.ndarray, np.ndarray]] = []
        for i in np.flatnonzero(length > LONG_WORD).tolist():
            ids = self._merge_long(self.byte_ids[data[starts[i]:ends[i]]].tolist())
            done.append((np.full(len(ids), i), np.array(ids, np.int64)))
        short = np.flatnonzero(length <= LONG_WORD)
        tokens = self.byte_ids[gather_ranges(data, starts[short], length[short])]
        word = np.repeat(short, length[short])
        while len(tokens):
            pair = np.full(len(tokens), self._size, np.int64)
            same = np.flatnonzero(word[1:] == word[:-1])
            pair[same] = self._pair_ranks[self._pair_index.get_indexer(tokens[same] * self._size + tokens[same + 1])]
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(pair, begins)
            counts = np.diff(np.append(begins, len(tokens)))
            active = np.repeat(lowest < self._size, counts)
            done.append((word[~active], tokens[~active]))
            at = np.flatnonzero(active & (pair == np.repeat(lowest, counts)))
            at = at[np.append(True, word[at[1:]] != word[at[:-1]])] if len(at) else at
            tokens[at] = pair[at]
            active[at + 1] = False
            tokens, word = tokens[active], word[active]
        word, tokens = (np.concatenate(x) for x in zip(*done)) if done else (np.empty(0, np.int64), np.empty(0, np.int64))
        return tokens[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(starts))


@lru_cache(maxsize=2)
def load_merges(rank_file: str) -> RankedMerges:
    """The merges of a rank file; a Python worker reads each file once."""
    return RankedMerges(rank_file)


def encode_texts(texts: pa.Array, dictionary: WordDictionary) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts in order, and where each text's ids start (with the end last)."""
    data, offsets = words.text_bytes(texts)
    starts = split_pieces(data, offsets)
    if not len(starts):
        return np.empty(0, np.uint32), np.zeros(len(offsets), np.int64)
    ids, length = dictionary.lookup(data, starts, np.append(starts[1:], len(data)))
    return ids, np.append(0, np.cumsum(length))[np.searchsorted(starts, offsets)]


def packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """A binary column whose rows are the bytes of ``values`` between the cuts."""
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [
        None, pa.py_buffer(np.ascontiguousarray(cuts * values.itemsize, np.int64)), pa.py_buffer(np.ascontiguousarray(values))]).cast(pa.binary())


def encode(docs: DataFrame, rank_file: str, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row and ``token_ids``, the packed ids of its text. Executors must be able to read the file."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = load_merges(rank_file).dictionary
        for batch in words.slices(batches, "_text"):
            ids, cuts = encode_texts(batch.column("_text"), dictionary)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed(ids.astype("<u4"), cuts)], [*keep, "token_ids"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(run, f"{schema}, token_ids binary")


def decode(tokens: DataFrame, rank_file: str, ids: str = "token_ids", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Columns ``keep`` of every row and ``decoded``, the bytes that its packed ids stand for; null ids give none."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = load_merges(rank_file)
        for batch in words.slices(batches, "_ids"):
            data, offsets = words.text_bytes(batch.column("_ids"))
            numbers = np.frombuffer(data.tobytes(), "<u4").astype(np.int64)
            length = merges.piece_length[numbers]
            cuts = np.append(0, np.cumsum(length))[offsets // 4]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], packed(gather_ranges(merges.piece_bytes, merges.piece_start[numbers], length), cuts)],
                                             [*keep, "decoded"])

    schema = ", ".join(f"`{c}` {tokens.schema[c].dataType.simpleString()}" for c in keep)
    return tokens.select(*keep, F.col(ids).alias("_ids")).mapInArrow(run, f"{schema}, decoded binary")


def encoded_documents(spark: SparkSession, tables_dir: str, rank_file: str | None = None) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to.

    The rank file defaults to the multilingual one in the folder TOKENIZER_DIR.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    encoded = encode(read_table(spark, tables_dir, "documents"), rank_file)
    digests = encoded.select("doc_id", (F.length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), "token_ids")
    decoded = decode(digests, rank_file, keep=("doc_id", "n_tokens", "ids_sha256"))
    return decoded.select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))
