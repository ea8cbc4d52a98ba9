"""Groups of near copies, by SetSketch registers and exact comparison of word shingles.

Each text is the set of its distinct five-word sequences. A set's sketch has 128 registers: the least of
exponentially distributed hashes of its elements in each register, on an exponentially spaced scale of whole
numbers. Two sets agree in a register about as often as they share elements.

1. Texts with equal sets are one class; only one text of a class goes on.
2. Classes that agree in all registers of some band are candidates, and chains of candidates form families. At
   a similarity of 0.85, a pair is missed with a probability of a few in a million.
3. Within a family, the likeliest similarity of every pair, given its registers and both set sizes, tells who
   has a plausible partner. Their full sets are compared exactly, and pairs at the threshold or above are linked.
   Large families are compared block by block.
4. Linked classes form components.

Defined results for unusual rows: null texts and texts without words have an empty set and link with nothing,
not even with each other; a text of one to four words is one shingle; repeated rows are copies; texts that share an
id are told apart; groups leave out rows without an id, and ``drop_near_copies`` places those after all others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import words
from sftloom.llm.byte_pairs import packed
from sftloom.operators.components import connect
from sftloom.sources.storage import job_dir
from sftloom.sources.tables import read_table

SHINGLE_WORDS = 5
REGISTERS = 128
SCALE = 1.001
BANDS = 64
BAND_REGISTERS = 8
BLOCK = 1024
# How far below the threshold an estimate may lie for a pair to be compared: five standard errors.
MARGIN = 0.17

_random = np.random.default_rng(11)
_BAND_OF = np.stack([_random.choice(REGISTERS, BAND_REGISTERS, replace=False) for _ in range(BANDS)])


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the distinct shingles of all texts, each text's in ascending order, and where each text's start."""
    data, offsets = words.text_bytes(texts)
    data = words.LOWER[data]
    starts, ends, first = words.split_words(data, offsets, words.NOT_SPACE)
    hashes = words.hash_words(data, starts, ends)
    shingles, text = words.ngrams(hashes, first, SHINGLE_WORDS)
    count = np.diff(first)
    few = np.flatnonzero((count > 0) & (count < SHINGLE_WORDS))
    whole = [words.combine(*hashes[first[i]:first[i + 1]][:, None])[0] ^ np.uint64(count[i]) for i in few.tolist()]
    shingles, text = np.append(shingles, np.array(whole, np.uint64)), np.append(text, few)
    order = np.argsort(shingles)
    order = order[np.argsort(text[order], kind="stable")]
    shingles, text = shingles[order], text[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])) if len(text) else np.empty(0, bool)
    return shingles[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def sketch(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The registers of every set; those of an empty set are 0.

    An element sends points into random registers, at distances that are exponentially distributed. Each
    register keeps its nearest point. An element stops once it is beyond all registers of its set.
    """
    sets = len(first) - 1
    least = np.full(sets * REGISTERS, np.inf)
    element, owner = shingles, np.repeat(np.arange(sets), np.diff(first))
    distance, turn = np.zeros(len(element)), 0
    while len(element):
        turn += 1
        drawn = words.mix(element ^ words.mix(np.array([turn], np.uint64)))
        distance = distance - np.log(((drawn >> np.uint64(12)).astype(float) + 0.5) / 2.0 ** 52)
        register = (words.mix(drawn) & np.uint64(REGISTERS - 1)).astype(np.int64)
        np.minimum.at(least, owner * REGISTERS + register, distance)
        if turn < 4 or turn % 8 == 0:
            farthest = least.reshape(sets, REGISTERS).max(axis=1)
            going = distance < farthest[owner]
            element, owner, distance = element[going], owner[going], distance[going]
    scaled = np.floor(1 - np.log(np.maximum(least, 1e-9) / REGISTERS) / np.log(SCALE))
    return np.where(np.isinf(least), 0, np.clip(scaled + 20_000, 1, 65_535)).astype("<u2").reshape(sets, REGISTERS)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The likeliest Jaccard similarity of every set of ``a`` with every set of ``b``, from registers and sizes."""
    above, below = np.zeros((len(a), len(b)), np.int16), np.zeros((len(a), len(b)), np.int16)
    for i in range(REGISTERS):
        above += a[:, i, None] > b[None, :, i]
        below += a[:, i, None] < b[None, :, i]
    u = size_a[:, None] / (size_a[:, None] + size_b[None, :])
    v = 1 - u
    equal = REGISTERS - above - below
    middle = v * v * (equal + above) + u * u * (equal + below)
    root = np.sqrt(np.maximum(middle * middle - 4 * REGISTERS * (u * v) ** 2 * equal, 0))
    return (middle - root) / (2 * REGISTERS * u * v)


def link_sets(sets: list[np.ndarray], registers: np.ndarray, percent: int) -> np.ndarray:
    """For each set, the first one of its component when sets of at least ``percent`` similarity are linked."""
    size = np.array([len(s) for s in sets], np.int64)
    plausible = estimate_similarity(registers, registers, size, size) >= percent / 100 - MARGIN
    np.fill_diagonal(plausible, False)
    some = np.flatnonzero(plausible.any(axis=1))
    roots = np.arange(len(sets))
    if not len(some):
        return roots
    row = np.repeat(np.arange(len(some)), size[some])
    distinct, element, times = np.unique(np.concatenate([sets[i] for i in some.tolist()]), return_inverse=True, return_counts=True)
    shared = times[element] > 1
    row, element = row[shared], element[shared]
    order = np.argsort(element, kind="stable")
    row, element = row[order], element[order]
    element = np.cumsum(np.append(0, element[1:] != element[:-1]))
    common = np.zeros((len(some), len(some)), np.float32)
    wide = max(64, (8 << 20) // len(some))
    for begin in range(0, int(element[-1]) + 1 if len(element) else 0, wide):
        part = slice(*np.searchsorted(element, [begin, begin + wide]))
        holds = np.zeros((len(some), min(wide, int(element[-1]) + 1 - begin)), np.float32)
        holds[row[part], element[part] - begin] = 1
        common += holds @ holds.T
    both = size[some][:, None] + size[some][None, :] - common
    linked = 100 * common.astype(float) >= percent * both.astype(float)
    left = np.ones(len(some), bool)
    for i in range(len(some)):
        if left[i]:
            group = np.zeros(len(some), bool)
            edge = np.array([i])
            while len(edge):
                group[edge], left[edge] = True, False
                edge = np.flatnonzero(linked[edge].any(axis=0) & left)
            roots[some[group]] = some[i]
    return roots


def _classes(docs: DataFrame) -> DataFrame:
    """``_id, _t, n_shingles, _a, _b, registers`` of every row: its keys, and its set's size, hash and sketch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "_text"):
            shingles, first = shingle_sets(batch.column("_text"))
            sums = [np.append(np.uint64(0), np.cumsum(words.mix(shingles ^ np.uint64(salt)), dtype=np.uint64)) for salt in (1, 2)]
            a, b = ((s[first[1:]] - s[first[:-1]]).view(np.int64) for s in sums)
            registers = packed(sketch(shingles, first).ravel(), np.arange(batch.num_rows + 1) * REGISTERS)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(np.diff(first)), pa.array(a), pa.array(b), registers],
                                             ["_id", "_t", "n_shingles", "_a", "_b", "registers"])

    return docs.mapInArrow(run, "_id long, _t long, n_shingles long, _a long, _b long, registers binary")


def _bands(classes: DataFrame) -> DataFrame:
    """``band, id``: hashes of the register values of every band of every class."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, _ = words.text_bytes(batch.column("registers"))
            registers = np.frombuffer(data.tobytes(), "<u2").reshape(-1, REGISTERS).astype(np.uint64)
            keys = [words.combine(np.full(len(registers), i, np.uint64), *registers[:, cells].T) for i, cells in enumerate(_BAND_OF)]
            ids = np.tile(batch.column("id").to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys).view(np.int64)), pa.array(ids)], ["band", "id"])

    return classes.select("registers", "id").mapInArrow(run, "band long, id long")


def _links(members: DataFrame, percent: int) -> DataFrame:
    """``a, b``: links within the families of ``family, pair, id, registers, _text``, rows in order of family and pair."""
    def solve(rows: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
        table = pa.Table.from_batches(rows).combine_chunks()
        sets: list[np.ndarray] = []
        for batch in words.slices(iter(table.to_batches()), "_text"):
            shingles, first = shingle_sets(batch.column("_text"))
            sets += np.split(shingles, first[1:-1])
        data, _ = words.text_bytes(table.column("registers").combine_chunks())
        ids = table.column("id").to_numpy()
        return ids, ids[link_sets(sets, np.frombuffer(data.tobytes(), "<u2").reshape(-1, REGISTERS), percent)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        at, found = None, []
        for batch in words.slices(batches, "_text"):
            family, pair = (batch.column(c).to_numpy() for c in ("family", "pair"))
            cuts = np.flatnonzero((family[1:] != family[:-1]) | (pair[1:] != pair[:-1])) + 1
            for begin, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(family)]):
                if at != (key := (family[begin], pair[begin])):
                    if waiting:
                        found.append(solve(waiting))
                    at, waiting = key, []
                waiting.append(batch.slice(begin, end - begin))
        if waiting:
            found.append(solve(waiting))
        if found:
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    once = members.repartition("family", "pair").dropDuplicates(["family", "pair", "id"])  # a repeated row is one member
    return once.sortWithinPartitions("family", "pair").mapInArrow(run, "a long, b long").where("a <> b")


def _groups(rows: DataFrame, percent: int) -> DataFrame:
    """``_id, _t, n_shingles, _first`` of every row of ``_id, _t, _text``: with the least ``_id, _t`` of its group.

    ``_t`` is the text's hash. Rows without an id or words have no ``_first``.
    """
    spark = rows.sparkSession
    folder = job_dir(spark, "near_duplicates")
    _classes(rows).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    usable = sketches.where("_id is not null and n_shingles > 0")
    classes = usable.groupBy("_a", "_b").agg(F.min(F.struct("_id", "_t")).alias("first"), F.min("registers").alias("registers"))
    # The id is that of the class, since several texts may have one document id.
    classes.withColumn("id", F.xxhash64("_a", "_b")).write.parquet(f"{folder}/classes")
    classes = spark.read.parquet(f"{folder}/classes")
    bands = _bands(classes)
    leaders = bands.groupBy("band").agg(F.min("id").alias("leader"), F.max("id").alias("last")).where("last > leader").drop("last")
    families = connect(bands.join(leaders, "band").select(F.col("id").alias("a"), F.col("leader").alias("b")))
    sizes = families.groupBy("root").agg(F.ceil(F.count(F.lit(1)) / (BLOCK // 2)).alias("blocks"))
    # Members of a large family lie in blocks; every two blocks are compared, each member with all others.
    block = F.pmod(F.xxhash64("id"), F.col("blocks"))
    others = F.when(F.col("blocks") <= 2, F.array(F.lit(0).cast("long"))).otherwise(F.transform(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda i: i != F.col("block")),
        lambda i: F.least(i, F.col("block")) * F.col("blocks") + F.greatest(i, F.col("block"))))
    placed = (families.join(sizes, "root").withColumn("block", block).select(F.col("root").alias("family"), "id", F.explode(others).alias("pair"))
              .join(classes.select("id", "first._id", "first._t", "registers"), "id"))
    links = _links(placed.join(rows, ["_id", "_t"]).select("family", "pair", "id", "registers", "_text"), percent)
    roots = connect(links)
    least = roots.join(classes.select("id", "first"), "id").groupBy("root").agg(F.min("first").alias("_least"))
    named = classes.select("_a", "_b", "id", "first").join(roots.join(least, "root").select("id", "_least"), "id", "left")
    out = sketches.join(named.select("_a", "_b", F.coalesce("_least", "first").alias("_first")), ["_a", "_b"], "left")
    return out.select("_id", "_t", "n_shingles", F.when((F.col("n_shingles") > 0) & F.col("_id").isNotNull(), F.col("_first")).alias("_first"))


def near_copy_groups(docs: DataFrame, percent: int = 85, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` of every row.

    Texts of at least ``percent`` similarity are linked; ``component_id`` is the smallest id that links lead to,
    and that document is the one ``kept``.
    """
    found = _groups(docs.select(F.col(doc_id).cast("long").alias("_id"), F.xxhash64(text).alias("_t"), F.col(text).alias("_text")), percent)
    component = F.coalesce("_first._id", "_id")
    return found.select(F.col("_id").alias("doc_id"), "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("_id"), F.lit(True)).alias("kept"))


def drop_near_copies(docs: DataFrame, percent: int = 80, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """One row of every group of near copies, the one with the smallest id, and one of every document without copies.

    Rows are told apart by id and text, so a repeated row stays once, and of several texts under one id only the
    copies go.
    """
    keyed = docs.withColumns({"_near_id": F.coalesce(F.col(doc_id).cast("long"), F.lit(2 ** 63 - 1)), "_near_t": F.xxhash64(text)})
    found = _groups(keyed.select(F.col("_near_id").alias("_id"), F.col("_near_t").alias("_t"), F.col(text).alias("_text")), percent)
    gone = found.where(F.col("_first") != F.struct("_id", "_t")).select(F.col("_id").alias("_near_id"), F.col("_t").alias("_near_t")).distinct()
    return keyed.join(gone, ["_near_id", "_near_t"], "left_anti").dropDuplicates(["_near_id", "_near_t"]).select(*docs.columns)


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near copies that every document belongs to."""
    return near_copy_groups(read_table(spark, tables_dir, "documents"))
