"""Operators on token sequences: truncation, padding, labels, packing, shuffling, decoding and audits.

Only tokenizer calls run in Python (Arrow-batched iterator UDFs that load the
tokenizer once per task); everything else is built-in array expressions, and
per-token statistics are exploded and aggregated with map-side combining.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sftloom.functions import arrays as A
from sftloom.operators.ordering import prefix_sum_by_column, rank_by_column

EOS_ID = 2
# Lookup tables larger than this are not collected for a broadcast.
MAX_VOCAB_ROWS = 1 << 21


def truncate_tokens(df: DataFrame, max_length: int, ids: str = "input_ids") -> DataFrame:
    """Keeps the first ``max_length`` ids; adds ``n_tokens`` and ``was_truncated`` (null ids stay null)."""
    cut = A.truncate(ids, max_length)
    return (df.withColumn("was_truncated", F.when(F.col(ids).isNotNull(), F.size(ids) > max_length))
              .withColumn(ids, cut)
              .withColumn("n_tokens", F.when(F.col(ids).isNotNull(), F.size(ids))))


def number_in_order(df: DataFrame, order_col: str, col: str = "number") -> DataFrame:
    """Adds ``col``: the 0-based position in ``order_col`` order, computed without a single-partition sort."""
    return rank_by_column(df, order_col, col).withColumn(col, F.col(col) - 1)


def pad_batches(df: DataFrame, batch_cols: Sequence[str], pad_id: int = EOS_ID, side: str = "right",
                ids: str = "input_ids") -> DataFrame:
    """Pads every sequence to the longest in its batch and adds ``attention_mask``.

    The window spans one micro-batch, a handful of rows.
    """
    width = F.max(F.size(ids)).over(Window.partitionBy(*batch_cols))
    return pad_to_width(df.withColumn("_width", width), "_width", pad_id, side, ids)


def pad_numbered(seqs: DataFrame, places: DataFrame, batch_cols: Sequence[str], pad_id: int = EOS_ID, side: str = "right",
                 key: str = "seq_id", ids: str = "input_ids") -> DataFrame:
    """:func:`pad_batches` for batches made from ``places``: rows of ``key``, ``size`` and the batch columns.

    Batch widths come from the sizes, so the id arrays of ``seqs`` are shuffled once, to join their places.
    """
    widths = places.withColumn("_width", F.max("size").over(Window.partitionBy(*batch_cols))).drop("size")
    return pad_to_width(seqs.join(widths, key), "_width", pad_id, side, ids)


def pad_to_width(df: DataFrame, width_col: str, pad_id: int = EOS_ID, side: str = "right", ids: str = "input_ids") -> DataFrame:
    """Pads every sequence to the length in ``width_col``, which is dropped, and adds ``attention_mask``."""
    return (df.withColumn("attention_mask", A.mask_for(ids, width_col, side))
              .withColumn(ids, A.pad_to(ids, width_col, pad_id, side)).drop(width_col))


def causal_lm_labels(df: DataFrame, ignore_index: int = -100) -> DataFrame:
    """Adds ``labels``: ids with padding (mask 0) set to ``ignore_index``; real EOS ids keep theirs."""
    return df.withColumn("labels", A.causal_labels("input_ids", "attention_mask", ignore_index))


def pack_sequences(df: DataFrame, order_col: str, block_length: int, eos_id: int = EOS_ID,
                   drop_last: bool = True, ids: str = "input_ids") -> DataFrame:
    """Joins sequences end to end, each followed by EOS, and cuts blocks of ``block_length`` ids.

    Returns ``block_id, input_ids, n_examples``. A sequence's stream segment
    starts at the exclusive prefix sum of segment lengths; it covers blocks
    ``start div L`` to ``(start + len) div L``, and only the slices of those
    blocks are shuffled. A block gathers at most ``L`` slices. The sums are taken
    over lengths alone and joined by ``order_col``, which must be unique.
    """
    L = block_length
    seg = df.select(order_col, F.concat(F.col(ids), F.array(F.lit(eos_id))).alias("_seg"))
    sizes = seg.select(order_col, F.size("_seg").cast("long").alias("_size"))
    seg = seg.join(prefix_sum_by_column(sizes, order_col, F.col("_size"), "_start").drop("_size"), order_col)
    end = F.col("_start") + F.size("_seg")  # exclusive
    blocks = seg.select("_start", "_seg", F.explode(F.sequence(F.floor(F.col("_start") / L).cast("long"),
                                                               F.floor((end - 1) / L).cast("long"))).alias("block_id"))
    lo = F.greatest(F.col("block_id") * L, F.col("_start"))
    hi = F.least((F.col("block_id") + 1) * L, F.col("_start") + F.size("_seg"))
    piece = F.slice("_seg", (lo - F.col("_start") + 1).cast("int"), (hi - lo).cast("int"))
    pieces = blocks.select("block_id", F.struct(F.col("_start").alias("s"), piece.alias("p")).alias("_piece"))
    packed = pieces.groupBy("block_id").agg(F.array_sort(F.collect_list("_piece")).alias("_pieces"))
    out = packed.select("block_id", F.flatten(F.transform("_pieces", lambda x: x["p"])).alias("input_ids"),
                        F.size("_pieces").alias("n_examples"))
    return out.where(F.size("input_ids") == L) if drop_last else out


def vocab_arrays(vocab: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Dense lookup arrays ``(piece, is_special, known)`` indexed by token id, from a size-checked vocabulary."""
    n = vocab.count()
    if n > MAX_VOCAB_ROWS:
        raise ValueError(f"vocabulary of {n} rows is too large to broadcast")
    pdf = vocab.select("token_id", "piece", "is_special").toPandas()
    size = int(pdf["token_id"].max()) + 1 if len(pdf) else 0
    pieces = np.full(size, "", dtype=object)
    special = np.zeros(size, dtype=bool)
    known = np.zeros(size, dtype=bool)
    ids = pdf["token_id"].to_numpy(dtype=np.int64)
    pieces[ids] = pdf["piece"].to_numpy(dtype=object)
    special[ids] = pdf["is_special"].to_numpy(dtype=bool)
    known[ids] = True
    return pieces, special, known


def vocab_lookup(vocab: DataFrame):
    """The vocabulary's lookup arrays as a broadcast variable, to reuse across many decodes."""
    return vocab.sparkSession.sparkContext.broadcast(vocab_arrays(vocab))


def decode_with_vocab(df: DataFrame, vocab, ids: str, out: str = "text") -> DataFrame:
    """Adds ``out``: the pieces of the non-special ids concatenated in order; null if an id is not in the vocabulary.

    ``vocab`` is the vocabulary table, collected once here after a size check,
    or a broadcast from :func:`vocab_lookup`. Each task decodes Arrow batches
    without a shuffle.
    """
    bc = vocab_lookup(vocab) if isinstance(vocab, DataFrame) else vocab

    @F.pandas_udf("string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces, special, known = bc.value
        for s in batches:
            cells = s.tolist()
            res: list = [None] * len(cells)
            live = [i for i, c in enumerate(cells) if c is not None]
            if live:
                arrays = [np.asarray(cells[i], dtype=np.int64).reshape(-1) for i in live]
                lens = np.fromiter((a.size for a in arrays), dtype=np.int64, count=len(arrays))
                flat = np.concatenate(arrays) if lens.sum() else np.zeros(0, dtype=np.int64)
                inside = (flat >= 0) & (flat < known.size)
                ids_ = np.where(inside, flat, 0)
                ok = inside & known[ids_]
                keep = ok & ~special[ids_]
                bounds = np.concatenate(([0], np.cumsum(lens)))
                for j, i in enumerate(live):
                    a, b = bounds[j], bounds[j + 1]
                    if ok[a:b].all():
                        res[i] = "".join(pieces[ids_[a:b][keep[a:b]]])
            yield pd.Series(res, dtype=object)

    return df.withColumn(out, decode(F.col(ids)))


def special_token_audit(seqs: DataFrame, vocab: DataFrame, eos_id: int = EOS_ID) -> DataFrame:
    """Per tokenizer: null, empty, EOS-terminated, inner-special and unknown-id counts.

    Special ids, a handful per vocabulary, are looked for within each row; unknown ones among the distinct ids' counts.
    """
    ids = F.col("input_ids")
    special = [r[0] for r in vocab.where("is_special").select("token_id").distinct().collect()]
    inner = F.slice(ids, F.lit(1), F.greatest(F.size(ids) - 1, F.lit(0)))
    per_tokenizer = seqs.groupBy("tokenizer").agg(
        F.count(F.lit(1)).alias("n_seqs"), F.count_if(ids.isNull()).alias("n_null"),
        F.count_if(F.size(ids) == 0).alias("n_empty"),
        F.count_if((F.size(ids) > 0) & (F.try_element_at(ids, F.lit(-1)) == eos_id)).alias("n_ending_eos"),
        F.count_if(F.arrays_overlap(inner, F.array(*map(F.lit, special)).cast(seqs.schema["input_ids"].dataType))).alias("n_inner_special"))
    known = vocab.where(F.col("is_special").isNotNull()).select("token_id")
    unknown = token_counts(seqs).join(known, "token_id", "left_anti").groupBy("tokenizer").agg(F.sum("n").alias("n_unknown_ids"))
    return per_tokenizer.join(unknown, "tokenizer", "left").withColumn("n_unknown_ids", F.coalesce("n_unknown_ids", F.lit(0)).cast("long"))


def token_counts(seqs: DataFrame) -> DataFrame:
    """Occurrences per tokenizer and id; partial aggregation keeps at most one row per id per task."""
    return (seqs.where(F.col("input_ids").isNotNull())
                .select("tokenizer", F.explode("input_ids").alias("token_id"))
                .groupBy("tokenizer", "token_id").agg(F.count(F.lit(1)).alias("n")))


def token_frequency_top_k(seqs: DataFrame, vocab: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent ids per tokenizer (ties to the smaller id) with their pieces."""
    counts = token_counts(seqs)
    w = Window.partitionBy("tokenizer").orderBy(F.col("n").desc(), F.col("token_id"))
    top = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    pieces = vocab.select("token_id", "piece")
    return top.join(pieces, "token_id", "left").select("tokenizer", "rank", "token_id", "n", "piece")


def heavy_hitters(seqs: DataFrame, share: float = 0.005) -> DataFrame:
    """Ids making up more than ``share`` of a tokenizer's ids, with their counts, from one counting pass."""
    counts = token_counts(seqs)
    total = F.sum("n").over(Window.partitionBy("tokenizer"))
    return (counts.withColumn("_total", total)
                  .where(F.col("n") >= F.lit(share) * F.col("_total"))
                  .select("tokenizer", "token_id", F.col("n").alias("approx_count")))


def sequence_length_profile(seqs: DataFrame, limits: Sequence[int] = (512, 1024, 2048)) -> DataFrame:
    """Per tokenizer: sequence counts, token totals, longest and mean length, and sequences over each limit."""
    n = F.size("input_ids")
    ok = F.col("input_ids").isNotNull()
    agg = seqs.groupBy("tokenizer").agg(
        F.count(F.lit(1)).alias("n_seqs"), F.count_if(~ok).alias("n_null"),
        F.coalesce(F.sum(F.when(ok, n)), F.lit(0)).cast("long").alias("total_tokens"),
        F.max(F.when(ok, n)).alias("max_len"),
        *[F.count_if(ok & (n > lim)).alias(f"n_over_{lim}") for lim in limits])
    denom = F.col("n_seqs") - F.col("n_null")
    return agg.select("tokenizer", "n_seqs", "n_null", "total_tokens", "max_len",
                      F.when(denom > 0, F.col("total_tokens") / denom).alias("mean_len"),
                      *[f"n_over_{lim}" for lim in limits])


def length_quantiles(seqs: DataFrame, probs: Sequence[float] = (0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate length quantiles per tokenizer from a bounded-size sketch; each value is a real length."""
    q = F.percentile_approx(F.size("input_ids"), list(probs), accuracy)
    agg = seqs.where(F.col("input_ids").isNotNull()).groupBy("tokenizer").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("tokenizer", "n", *[F.col("_q")[i].cast("int").alias(f"p{int(round(p * 100))}")
                                          for i, p in enumerate(probs)])


def padding_vs_packing(seqs: DataFrame, batch_sizes: Sequence[int] = (1, 2, 4, 8), max_length: int = 512) -> DataFrame:
    """Tokens spent on padding per batch size against the blocks packing would need."""
    lens = number_in_order(seqs.select("seq_id", F.least(F.size("input_ids"), F.lit(max_length)).alias("_len")),
                           "seq_id")
    per_b = lens.select("_len", "number", F.explode(F.array(*[F.lit(b) for b in batch_sizes])).alias("batch_size"))
    mb = per_b.groupBy("batch_size", F.floor(F.col("number") / F.col("batch_size")).alias("_mb")).agg(
        F.count(F.lit(1)).alias("_k"), F.max("_len").alias("_w"), F.sum("_len").alias("_real"))
    agg = mb.groupBy("batch_size").agg(F.sum("_real").cast("long").alias("real_tokens"),
                                       F.sum(F.col("_k") * F.col("_w")).cast("long").alias("padded_tokens"),
                                       F.sum("_k").alias("_n"))
    return agg.select(
        F.col("batch_size").cast("int").alias("batch_size"), "real_tokens", "padded_tokens",
        F.when(F.col("padded_tokens") > 0, 1 - F.col("real_tokens") / F.col("padded_tokens")).alias("pad_share"),
        F.ceil((F.col("real_tokens") + F.col("_n")) / F.lit(max_length)).cast("long").alias("packed_blocks"))


def tokenization_coverage(seqs: DataFrame, records: DataFrame) -> DataFrame:
    """Per tokenizer: sequences, distinct records, records encoded more than once, orphans and null sequences."""
    known = records.select("record_id").distinct().withColumn("_known", F.lit(True))
    per_rec = seqs.groupBy("tokenizer", "record_id").agg(
        F.count(F.lit(1)).alias("_k"), F.count_if(F.col("input_ids").isNull()).alias("_null"))
    j = per_rec.join(known, "record_id", "left")
    return j.groupBy("tokenizer").agg(
        F.sum("_k").cast("long").alias("n_seqs"), F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("_k") > 1).alias("n_multi"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_k"))), F.lit(0)).cast("long").alias("n_orphan"),
        F.sum("_null").cast("long").alias("n_null"))
