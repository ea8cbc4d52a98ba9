"""Removes passages that stand more than once in a corpus, found with suffix arrays of shards.

A byte goes when it is covered by a string of ``length`` bytes that also starts elsewhere, in the same text or
another. Equal strings must meet in one shard without moving the whole corpus, so texts are first cut into
regions: each string of ``length`` bytes has a least hash among its short grams, and a region is a stretch whose
strings share that gram. Equal strings have equal grams.

1. Grams are counted over the corpus. Most stand once, and their regions hold nothing repeated.
2. The other regions are sent to shards by gram. A shard keeps each distinct region once, sorts all suffixes by
   induced sorting, and finds the places whose common prefix with a neighbour reaches ``length``.
3. Covered spans are gathered by text and cut out.

A gram that stands in very many regions would fill one shard. The strings of its regions are counted one by one
instead, by hash, so no shard grows with a frequent passage.

With ``keep_first``, the first occurrence of each string stays, so that no passage is lost to the corpus. Texts are taken in
the order of a hash of their id and text, the same for all strings: a passage that stands whole in two texts stays whole in
one of them.

Defined results for unusual rows: null texts count as empty and give no bytes; texts shorter than ``length`` stay
whole; repeated rows are repeated text and lose everything such strings cover, but with ``keep_first`` rows of equal id and text
keep the same bytes; overlapping strings count.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import words
from sftloom.llm.byte_pairs import gather_ranges, packed
from sftloom.llm.suffix_arrays import RollingHash, repeated_places, suffix_array
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table

LENGTH = 200
GRAM = 32
# A gram with more regions than this is handled string by string.
FREQUENT_REGIONS = 20_000
SHARD_BYTES = 2 << 20


def find_regions(data: np.ndarray, offsets: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, RollingHash]:
    """First string, number of strings, and gram hash of every region, in order; and the rolling hash of the bytes."""
    hashes = RollingHash(data)
    n = len(data) - length + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), hashes
    grams = words.mix(hashes.all_of(gram))
    low = np.uint64((1 << 28) - 1)
    value = (grams & ~low) | (np.arange(len(grams), dtype=np.uint64) & low)
    # The least value of each run of `wide` grams: the least of the rest of one block and the beginning of the next.
    wide = length - gram + 1
    padded = np.full(-(-len(value) // wide) * wide, np.iinfo(np.uint64).max)
    padded[:len(value)] = value
    blocks = padded.reshape(-1, wide)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(behind[:n], ahead[wide - 1:wide - 1 + n])
    text_end = np.repeat(offsets[1:], np.diff(offsets))[:n]
    fits = np.arange(n) + length <= text_end
    begins = fits.copy()
    begins[1:] &= ~fits[:-1] | (least[1:] != least[:-1])
    text_starts = offsets[:-1][offsets[:-1] < n]
    begins[text_starts] = fits[text_starts]
    start = np.flatnonzero(begins)
    count = np.diff(np.append(start, n))
    room = text_end[start] - length + 1 - start
    place = (least[start] & low).astype(np.int64)
    place += (start >> 28 << 28)
    place += np.where(place < start, 1 << 28, 0)
    return start, np.minimum(count, room), grams[place], hashes


def shard_repeats(pieces: list[bytes], counts: np.ndarray, length: int, keep_first: bool = False) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each distinct piece, where the runs of repeated strings begin and where the last of each ends.

    With ``keep_first``, strings that stand in no earlier place of the pieces do not count.
    """
    sizes = np.array([len(p) for p in pieces], np.int64)
    text = np.frombuffer(b"\0".join(pieces) + b"\0\0", np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    text[ends], text[-1] = 1, 0
    hashes = RollingHash(text)
    repeated = repeated_places(suffix_array(text, length, hashes), hashes, length)
    if keep_first:
        places = np.flatnonzero(repeated)
        repeated[places[np.unique(hashes.of(places, np.full(len(places), length)), return_index=True)[1]]] = False
    out = []
    for start, size, count in zip(starts.tolist(), sizes.tolist(), counts.tolist()):
        here = repeated[start:start + size - length + 1] if count == 1 or keep_first else np.ones(size - length + 1, bool)
        edge = np.diff(np.concatenate([[0], here.view(np.int8), [0]]))
        out.append((np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1 + length))
    return out


def _region_rows(docs: DataFrame, what: str, length: int, gram: int) -> DataFrame:
    """Passes over texts: ``grams`` gives one row a region; ``pieces`` the bytes of the regions whose grams a row
    lists in ``_grams``; ``strings`` the hash and place of every string of those in ``_frequent``."""
    schemas = {"grams": "_a long, _b long, gram long", "pieces": "gram long, _a long, _b long, at int, piece binary",
               "strings": "string long, _a long, _b long, at int"}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "_text"):
            data, offsets = words.text_bytes(batch.column("_text"))
            start, count, grams, hashes = find_regions(data, offsets, length, gram)
            text = np.searchsorted(offsets, start, side="right") - 1
            if what != "grams":
                wanted = batch.column("_grams" if what == "pieces" else "_frequent")
                lists = np.repeat(np.arange(batch.num_rows), wanted.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
                keys = words.mix(lists.astype(np.uint64)) ^ wanted.flatten().to_numpy().view(np.uint64)
                chosen = np.isin(words.mix(text.astype(np.uint64)) ^ grams, keys)
                start, count, grams, text = (x[chosen] for x in (start, count, grams, text))
            a, b = (batch.column(c).take(pa.array(text)) for c in ("_a", "_b"))
            at = start - offsets[text]
            if what == "grams":
                columns = [a, b, pa.array(grams.view(np.int64))]
            elif what == "pieces":
                size = count + length - 1
                pieces = packed(gather_ranges(data, start, size), np.append(0, np.cumsum(size)))
                columns = [pa.array(grams.view(np.int64)), a, b, pa.array(at.astype(np.int32)), pieces]
            else:
                row = np.repeat(np.arange(len(start)), count)
                place = gather_ranges(np.arange(len(data)), start, count)
                columns = [pa.array(words.mix(hashes.of(place, length)).view(np.int64)), a.take(pa.array(row)), b.take(pa.array(row)),
                           pa.array((place - offsets[text[row]]).astype(np.int32))]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schemas[what].split(", ")])

    return docs.mapInArrow(run, schemas[what])


def _shard_spans(pieces: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """``_a, _b, start, end`` of the spans that repeated strings cover; pieces come in order of their grams."""
    def solve(rows: pa.Table) -> pa.RecordBatch:
        a, b, at = (rows.column(c).to_numpy() for c in ("_a", "_b", "at"))
        order = np.lexsort((at, b, a))
        a, b, at = a[order], b[order], at[order]
        pieces = np.array(rows.column("piece").to_pylist(), dtype=object)[order]
        distinct, first, number = np.unique(pieces, return_index=True, return_inverse=True)
        by_place = np.argsort(first)  # distinct pieces in the order of their first places
        distinct, first, number = distinct[by_place], first[by_place], np.argsort(by_place)[number]
        found = shard_repeats(distinct.tolist(), np.bincount(number), length, keep_first)
        runs = np.array([len(s) for s, _ in found])
        start, end = (np.concatenate(x) for x in zip(*found))
        leader = first[number]
        later = keep_first & ((a != a[leader]) | (b != b[leader]) | (at != at[leader]))  # these go whole
        own = np.where(later, 0, runs[number])
        row = np.repeat(np.arange(len(number)), own)
        run = gather_ranges(np.arange(len(start)), (np.cumsum(runs) - runs)[number], own)
        whole = np.flatnonzero(later)
        sizes = np.array([len(p) for p in distinct])[number[whole]]
        rows_of = np.concatenate([row, whole])
        spans = [np.concatenate([at[row] + start[run], at[whole]]), np.concatenate([at[row] + end[run], at[whole] + sizes])]
        return pa.RecordBatch.from_arrays([pa.array(a[rows_of]), pa.array(b[rows_of]), *(pa.array(x.astype(np.int32)) for x in spans)],
                                          ["_a", "_b", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        size = 0
        for batch in words.slices(batches, "piece", SHARD_BYTES // 2):
            waiting.append(batch)
            size += batch.column("piece").nbytes
            if size >= SHARD_BYTES:
                rows = pa.Table.from_batches(waiting)
                grams = rows.column("gram").to_numpy()
                cut = int(np.searchsorted(grams, grams[-1]))  # the last gram may go on in the next batch
                if cut:
                    yield solve(rows.slice(0, cut))
                    rest = pa.concat_tables([rows.slice(cut)]).combine_chunks()
                    waiting, size = rest.to_batches(), rest.column("piece").nbytes
        if waiting:
            yield solve(pa.Table.from_batches(waiting))

    return pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(run, "_a long, _b long, start int, end int")


def find_repeats(keyed: DataFrame, length: int, gram: int, frequent: int, keep_first: bool = False) -> DataFrame:
    """``_a, _b, _spans``: the covered spans of each text of ``_a, _b, _text``.

    Texts move with all columns of ``keyed``, so that a later join of ``keyed`` on its keys reuses the same exchange.
    """
    spark = keyed.sparkSession
    regions = _region_rows(keyed.select("_a", "_b", "_text"), "grams", length, gram)
    path = f"{job_dir(spark, 'repeated_text')}/grams"
    regions.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").write.parquet(path)
    counted = spark.read.parquet(path)
    any_frequent = bool(counted.where(F.col("n") > frequent).head(1))
    is_frequent = F.col("n") > frequent
    wanted = regions.join(counted, "gram").groupBy("_a", "_b").agg(
        F.collect_set(F.when(~is_frequent, F.col("gram"))).alias("_grams"), F.collect_set(F.when(is_frequent, F.col("gram"))).alias("_frequent"))
    chosen = keyed.join(wanted, ["_a", "_b"])
    spans = _shard_spans(_region_rows(chosen, "pieces", length, gram), length, keep_first)
    if any_frequent:
        strings = _region_rows(chosen, "strings", length, gram)
        counted = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n"), *([F.min(F.struct("_a", "_b", "at")).alias("first")] if keep_first else []))
        found = strings.join(counted.where("n > 1").drop("n"), "string")
        if keep_first:
            found = found.where(F.struct("_a", "_b", "at") != F.col("first"))
        spans = spans.union(found.select("_a", "_b", F.col("at").alias("start"), (F.col("at") + length).alias("end")))
    return spans.groupBy("_a", "_b").agg(F.collect_set(F.struct("start", "end")).alias("_spans"))


def cut_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: tuple[str, ...] = ("doc_id",), length: int = LENGTH,
                gram: int = GRAM, frequent: int = FREQUENT_REGIONS, whole_characters: bool = False, keep_first: bool = False) -> DataFrame:
    """Columns ``keep`` of every row; ``kept``, the bytes of its text that no repeated string covers; and the numbers
    ``n_bytes``, ``n_removed`` and ``n_spans`` of bytes, bytes removed and stretches removed.

    With ``whole_characters``, characters of which a part would stay go too, so that ``kept`` is valid text. With
    ``keep_first``, the first occurrence of each string stays.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    keys = {"_a": F.xxhash64(doc_id, body), "_b": F.xxhash64(body, F.lit(1))}
    keyed = docs.select(*(F.col(c).alias(f"_k{i}") for i, c in enumerate(keep)), *(k.alias(n) for n, k in keys.items()), body.alias("_text"))
    spans = find_repeats(keyed, length, gram, frequent, keep_first)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "_text"):
            data, offsets = words.text_bytes(batch.column("_text"))
            lists = batch.column("_spans")
            base = np.repeat(offsets[:-1], lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            flat = lists.flatten()
            cover = np.zeros(len(data) + 1, np.int64)
            np.add.at(cover, base + flat.field("start").to_numpy(), 1)
            np.add.at(cover, base + flat.field("end").to_numpy(), -1)
            gone = np.cumsum(cover)[:-1] > 0
            if whole_characters and gone.any():
                character = np.cumsum((data & 0xC0) != 0x80) - 1
                gone = np.bincount(character, gone)[character] > 0
            begins = np.append(gone, False)
            begins[1:] &= ~gone
            begins[offsets] = np.append(gone, False)[offsets]
            removed, runs, left = (np.append(0, np.cumsum(x)) for x in (gone, begins[:-1], ~gone))
            kept = packed(data[~gone], left[offsets])
            numbers = [pa.array(np.diff(x)) for x in (offsets, removed[offsets], runs[offsets])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:len(keep)], *numbers, kept], [*keep, "n_bytes", "n_removed", "n_spans", "kept"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    joined = keyed.join(spans, ["_a", "_b"], "left").select(*(f"_k{i}" for i in range(len(keep))), "_text", "_spans")
    return joined.mapInArrow(cut, f"{schema}, n_bytes long, n_removed long, n_spans long, kept binary")


def drop_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", length: int = LENGTH, keep_first: bool = False,
                 frequent: int = FREQUENT_REGIONS) -> DataFrame:
    """All rows and columns of ``docs``, the text without repeated passages, or with one occurrence of each where
    ``keep_first`` is set; null texts become empty."""
    others = tuple(c for c in docs.columns if c != text)
    cut = cut_repeats(docs, text, doc_id, others, length, frequent=frequent, whole_characters=True, keep_first=keep_first)
    return cut.withColumn(text, F.decode("kept", "UTF-8")).select(*docs.columns)


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document stands elsewhere too, and a digest of what is left without it."""
    cut = cut_repeats(read_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
