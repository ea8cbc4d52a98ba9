"""Packing of tokenized documents into sequences of bounded length with little padding.

Every document is tokenized and closed by an end id. Whole sequences are cut from long documents at once; what
is left is cut into smaller pieces, and groups of pieces are divided over sequences by Karmarkar-Karp multiway
differencing: each piece starts as a partial division of its own, and the two most uneven divisions are merged
again and again, the fullest sequence of one with the emptiest of the other, so their imbalances cancel. The
number of sequences is the least that could hold the group and rises whenever one exceeds the limit.

Groups are formed from neighbouring rows within a task, so packing moves no data between executors, and a
task that is run again gives the same sequences.

Defined results for unusual rows: null and empty texts are documents of just the end id; repeated rows are
packed each; an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import words
from sftloom.llm.byte_pairs import WordDictionary, encode_texts, packed
from sftloom.sources.tables import read_table

SEQUENCE_TOKENS = 1024
PIECE_TOKENS = 256
GROUP_PIECES = 2048


@lru_cache(maxsize=2)
def _load_tokenizer(tokenizer_file: str) -> WordDictionary:
    """Words of a byte-level tokenizer file, encoded once each."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.encode_special_tokens = True  # their strings in a text are ordinary text

    def encode_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        raw = data.tobytes()
        found = [e.ids for e in tokenizer.encode_batch_fast([raw[a:b].decode("utf-8", "replace") for a, b in zip(starts.tolist(), ends.tolist())],
                                                            add_special_tokens=False)]
        return np.array([i for ids in found for i in ids], np.int64), np.array([len(ids) for ids in found], np.int64)

    return WordDictionary(encode_words)


def divide(sizes: np.ndarray, n: int) -> np.ndarray:
    """The part, from 0 to ``n - 1``, of each size in a division into ``n`` parts with nearly equal sums."""
    # A division lists its parts that hold anything, the largest sum first, and for each the node of its members.
    left, right = [np.full(len(sizes), -1)], [np.full(len(sizes), -1)]
    nodes = len(sizes)
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes.tolist())]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        (_, _, a, a_node), (_, _, b, b_node) = heapq.heappop(heap), heapq.heappop(heap)
        both = max(0, len(a) + len(b) - n)  # parts that must take members of the two
        sums = np.concatenate([a[:len(a) - both], a[len(a) - both:] + b[len(b) - both:][::-1], b[:len(b) - both]])
        merged = np.arange(nodes, nodes + both)
        left.append(a_node[len(a) - both:])
        right.append(b_node[len(b) - both:][::-1])
        nodes += both
        node = np.concatenate([a_node[:len(a) - both], merged, b_node[:len(b) - both]])
        order = np.argsort(-sums, kind="stable")
        sums, node = sums[order], node[order]
        heapq.heappush(heap, (-int(sums[0] - (sums[-1] if len(sums) == n else 0)), serial, sums, node))
        serial += 1
    parts = np.empty(nodes, np.int64)
    parts[heap[0][3]] = np.arange(len(heap[0][3]))
    left_of, right_of = np.concatenate(left), np.concatenate(right)
    for node in range(nodes - 1, len(sizes) - 1, -1):
        parts[left_of[node]] = parts[right_of[node]] = parts[node]
    return parts[:len(sizes)]


def pack_group(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence of each piece, with as few sequences as a near-equal division allows."""
    n = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        parts = divide(sizes, n)
        if np.bincount(parts, sizes).max() <= capacity:
            return parts
        n += 1


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = SEQUENCE_TOKENS, piece: int = PIECE_TOKENS, end_id: int = 0,
         text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most ``capacity`` tokens.

    Columns: those of ``keep``; ``start`` and ``length`` of the piece in its document's ``doc_tokens`` ids;
    ``sequence_id`` and ``offset``, its place; ``token_ids``, four little-endian bytes each. The pieces of a
    sequence, ordered by offset, are the sequence. Executors must be able to read the tokenizer file.
    """
    names = ["start", "length", "doc_tokens", "sequence_id", "offset", "token_ids"]

    def cut(batch: pa.RecordBatch, dictionary: WordDictionary) -> pa.Table:
        """Pieces of one batch of documents; a piece of full length is a sequence of its own."""
        ids, cuts = encode_texts(batch.column("_text"), dictionary)
        ids = np.insert(ids, cuts[1:], end_id).astype("<u4")
        cuts = cuts + np.arange(len(cuts))
        doc_tokens = np.diff(cuts)
        whole, rest = doc_tokens // capacity, -(-(doc_tokens % capacity) // piece)
        row = np.repeat(np.arange(batch.num_rows), whole + rest)
        number = np.arange(len(row)) - np.repeat(np.cumsum(whole + rest) - whole - rest, whole + rest)
        after = np.maximum(number - whole[row], 0)
        start = np.minimum(number, whole[row]) * capacity + after * piece
        length = np.where(number < whole[row], capacity, np.minimum(piece, doc_tokens[row] - start))
        token_ids = packed(ids, np.append(cuts[row] + start, len(ids)))
        rows = pa.Table.from_batches([batch.select(list(range(len(keep))))]).take(pa.array(row))
        for name, column in (("start", start), ("length", length), ("doc_tokens", doc_tokens[row]), ("token_ids", token_ids)):
            rows = rows.append_column(name, column if isinstance(column, pa.Array) else pa.array(column, pa.int64()))
        return rows

    def place(pieces: pa.Table, sequence: np.ndarray) -> Iterator[pa.RecordBatch]:
        length = pieces.column("length").to_numpy()
        order = np.argsort(sequence, kind="stable")
        before = np.cumsum(length[order]) - length[order]
        first = np.append(True, np.diff(sequence[order]) != 0)
        offset = np.empty(len(order), np.int64)
        offset[order] = before - np.maximum.accumulate(np.where(first, before, 0))
        out = pieces.append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))
        yield from out.select([*keep, *names]).to_batches()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        dictionary = _load_tokenizer(tokenizer_file)
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[pa.Table] = []

        def flush() -> Iterator[pa.RecordBatch]:
            nonlocal next_id, waiting
            pieces, waiting = pa.concat_tables(waiting), []
            sequence = pack_group(pieces.column("length").to_numpy(), capacity)
            yield from place(pieces, sequence + next_id)
            next_id += int(sequence.max()) + 1

        for batch in words.slices(batches, "_text"):
            pieces = cut(batch, dictionary)
            full = pieces.column("length").to_numpy() == capacity
            if full.any():
                yield from place(pieces.filter(pa.array(full)), next_id + np.arange(int(full.sum())))
                next_id += int(full.sum())
            pieces = pieces.filter(pa.array(~full))
            while pieces.num_rows:
                room = GROUP_PIECES - sum(t.num_rows for t in waiting)
                waiting.append(pieces.slice(0, room))
                pieces = pieces.slice(room)
                if sum(t.num_rows for t in waiting) == GROUP_PIECES:
                    yield from flush()
        if waiting:
            yield from flush()

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    rows = docs.select(*keep, F.col(text).alias("_text"))
    return rows.mapInArrow(run, f"{schema}, start long, length long, doc_tokens long, sequence_id long, offset long, token_ids binary")


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences, with a checksum of its ids.

    The tokenizer defaults to the English byte-level one in the folder TOKENIZER_DIR.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_file)
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
