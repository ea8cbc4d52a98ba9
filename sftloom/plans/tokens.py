"""Jobs over tokenized sequences and the vocabulary: model-ready batches, packing and token audits."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sftloom.functions import arrays as A
from sftloom.operators import ordering as O
from sftloom.operators import tokens as T
from sftloom.operators.latest import current_records
from sftloom.operators.tokenizer import TokenizerSpec, default_tokenizer_spec, tokenize
from sftloom.plans.prepare import prepare_examples
from sftloom.sources.encodings import encode_with_store
from sftloom.sources.tables import read_table

TRAIN_TOKENIZER = "bpe8k-a"


def _seqs(spark, tables_dir, tokenizer: str | None = TRAIN_TOKENIZER, non_null: bool = True) -> DataFrame:
    s = read_table(spark, tables_dir, "token_seqs")
    if tokenizer is not None:
        s = s.where(F.col("tokenizer") == tokenizer)
    return s.where(F.col("input_ids").isNotNull()) if non_null else s


def truncate_sequences(spark: SparkSession, tables_dir: str, max_length: int = 512) -> DataFrame:
    """Every sequence cut to ``max_length`` ids, flagged when it lost ids."""
    seqs = read_table(spark, tables_dir, "token_seqs").select("seq_id", "input_ids")
    return T.truncate_tokens(seqs, max_length).select(
        "seq_id", "input_ids", F.col("n_tokens").cast("int").alias("n_tokens"), "was_truncated")


def pad_micro_batches(spark: SparkSession, tables_dir: str, batch_size: int = 2, pad_id: int = T.EOS_ID,
                      side: str = "right") -> DataFrame:
    """Sequences numbered in seq_id order, cut into micro-batches and padded to each batch's longest."""
    seqs = _seqs(spark, tables_dir).select("seq_id", "input_ids")
    numbered = T.number_in_order(seqs.select("seq_id", F.size("input_ids").alias("size")), "seq_id")
    places = numbered.withColumn("micro_batch", F.floor(F.col("number") / batch_size).cast("long"))
    return T.pad_numbered(seqs, places, ["micro_batch"], pad_id, side).select("seq_id", "micro_batch", "input_ids",
                                                                         "attention_mask")


def causal_lm_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training labels of the padded micro-batches, padding masked out."""
    return T.causal_lm_labels(pad_micro_batches(spark, tables_dir)).select("seq_id", "labels")


def pack_token_blocks(spark: SparkSession, tables_dir: str, block_length: int = 512, drop_last: bool = True) -> DataFrame:
    """Sequences packed end to end into blocks of ``block_length`` ids."""
    return T.pack_sequences(_seqs(spark, tables_dir).select("seq_id", "input_ids"), "seq_id", block_length,
                            T.EOS_ID, drop_last)


def shuffle_epochs(spark: SparkSession, tables_dir: str, num_epochs: int = 3, seed=42) -> DataFrame:
    """Every sequence once per epoch, in a fresh seeded order per epoch."""
    s = _seqs(spark, tables_dir).select("seq_id")
    return O.shuffle_epochs(s, ["seq_id"], num_epochs, seed).select(
        "seq_id", F.col("epoch").cast("int").alias("epoch"), "position")


def build_training_batches(spark: SparkSession, tables_dir: str, run_id: int | None = None) -> DataFrame:
    """Truncated, shuffled, padded and labelled micro-batches and steps for one run.

    The run is ``run_id`` or, when not given, the smallest run id with a step
    limit or an epoch count. Only that run's configuration row reaches the driver.
    """
    runs = read_table(spark, tables_dir, "runs").where((F.col("max_steps") > 0) | F.col("num_epochs").isNotNull())
    if run_id is not None:
        runs = runs.where(F.col("run_id") == run_id)
    first = runs.agg(F.min("run_id")).first()[0]
    cfg = runs.where(F.col("run_id") == first).collect() if first is not None else []
    if not cfg:
        raise ValueError("no run with a step limit or an epoch count")
    c = cfg[0]
    B, G, S, L = int(c["batch_size"]), int(c["grad_accum"]), int(c["max_steps"]), int(c["max_seq_length"])
    E = c["num_epochs"]
    seqs = _seqs(spark, tables_dir).select("seq_id", A.truncate("input_ids", L).alias("input_ids"))
    n = seqs.count()
    epochs = O.epochs_needed(n, B, G, S, E)
    shuffled = O.shuffle_epochs(seqs.select("seq_id", F.size("input_ids").alias("size")), ["seq_id"], epochs, int(c["seed"]))
    batched = O.assign_batches(shuffled, n, B, G, S)
    if S <= 0 and E is not None and float(E) != math.floor(float(E)):
        steps_per_epoch = -(-n // (B * G))
        batched = batched.where(F.col("step") <= math.ceil(float(E) * steps_per_epoch))
    padded = T.causal_lm_labels(T.pad_numbered(seqs, batched, ["epoch", "micro_batch"]))
    return padded.select(F.col("epoch").cast("int").alias("epoch"), "position", "seq_id", "micro_batch", "slot", "step",
                         "input_ids", "attention_mask", "labels")


def length_grouped_batches(spark: SparkSession, tables_dir: str, batch_size: int = 2, grad_accum: int = 4, max_length: int = 512,
                           seed=42, steps_per_group: int = 50, pad_id: int = T.EOS_ID) -> DataFrame:
    """Micro-batches of sequences of similar length, which need less padding, still shuffled overall.

    A seeded shuffle deals the sequences into groups of ``steps_per_group`` optimizer steps; within a group they run
    from the longest to the shortest.
    """
    seqs = _seqs(spark, tables_dir).select("seq_id", A.truncate("input_ids", max_length).alias("input_ids"))
    step = batch_size * grad_accum
    size = steps_per_group * step
    ranked = O.rank_by_seeded_hash(seqs.select("seq_id", F.size("input_ids").alias("size")), ["seq_id"], seed)
    grouped = ranked.withColumn("group", F.floor((F.col("rank") - 1) / size))
    place = F.row_number().over(Window.partitionBy("group").orderBy(F.desc("size"), "rank")) - 1
    placed = grouped.select("seq_id", "size", F.col("size").alias("n_tokens"), (F.col("group") * size + place).alias("position"))
    placed = placed.withColumns({"micro_batch": F.floor(F.col("position") / batch_size), "step": F.floor(F.col("position") / step) + 1})
    return T.causal_lm_labels(T.pad_numbered(seqs, placed, ["micro_batch"], pad_id)).select(
        "seq_id", "n_tokens", "position", "micro_batch", "step", "input_ids", "attention_mask", "labels")


def decode_token_seqs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sequence decoded with the vocabulary, special ids skipped."""
    seqs = read_table(spark, tables_dir, "token_seqs").select("seq_id", "input_ids")
    return T.decode_with_vocab(seqs, read_table(spark, tables_dir, "vocab"), "input_ids").select("seq_id", "text")


def special_token_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tokenizer: null, empty, EOS-terminated, inner-special and unknown-id counts."""
    return T.special_token_audit(read_table(spark, tables_dir, "token_seqs"), read_table(spark, tables_dir, "vocab"))


def token_frequency_top_k(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent ids per tokenizer with their pieces."""
    return T.token_frequency_top_k(read_table(spark, tables_dir, "token_seqs"), read_table(spark, tables_dir, "vocab"), k)


def approx_token_heavy_hitters(spark: SparkSession, tables_dir: str, share: float = 0.005) -> DataFrame:
    """Ids making up more than ``share`` of each tokenizer's ids, with their counts."""
    return T.heavy_hitters(read_table(spark, tables_dir, "token_seqs"), share)


def sequence_length_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tokenizer: sequence counts, token totals, longest and mean length, and sequences over each limit."""
    return T.sequence_length_profile(read_table(spark, tables_dir, "token_seqs"))


def approx_sequence_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and tail sequence lengths per tokenizer."""
    return T.length_quantiles(read_table(spark, tables_dir, "token_seqs"))


def padding_vs_packing_cost(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Padding spent at several batch sizes against the blocks packing would need."""
    return T.padding_vs_packing(_seqs(spark, tables_dir).select("seq_id", "input_ids"))


def tokenization_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tokenizer: sequences, records covered, records encoded twice, orphans and nulls."""
    return T.tokenization_coverage(read_table(spark, tables_dir, "token_seqs"), read_table(spark, tables_dir, "qa_records"))


def tokenize_prepared_text(spark: SparkSession, tables_dir: str, tokenizer: TokenizerSpec | None = None,
                           add_eos: bool = True, store: str | None = None) -> DataFrame:
    """The prepared training examples encoded with the model's tokenizer, end-of-sequence appended.

    With ``store``, encodings are kept there, and a later run tokenizes only texts that are new or changed.
    """
    spec = tokenizer or default_tokenizer_spec()
    prepared = prepare_examples(current_records(read_table(spark, tables_dir, "qa_records"), columns=["question", "response"]))
    encoded = encode_with_store(prepared, "text", spec, store, add_eos) if store else tokenize(prepared, "text", spec, add_eos)
    return encoded.select("record_id", "split", "input_ids", "n_tokens")


def prepared_length_profile(spark: SparkSession, tables_dir: str, tokenizer: TokenizerSpec | None = None,
                            limits=(512, 1024, 2048)) -> DataFrame:
    """Token lengths of the prepared examples per split, and how many each sequence-length limit would cut.

    Shows what a training length limit (512 in the launcher, 2048 by default)
    costs before a run starts; lengths include the appended end-of-sequence id.
    """
    encoded = tokenize_prepared_text(spark, tables_dir, tokenizer, add_eos=True)
    n = F.col("n_tokens")
    return encoded.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_examples"), F.sum(n).cast("long").alias("total_tokens"),
        F.max(n).alias("max_tokens"), F.avg(n).alias("mean_tokens"),
        *[F.count_if(n > lim).alias(f"n_over_{lim}") for lim in limits],
        *[F.sum(F.greatest(n - lim, F.lit(0))).cast("long").alias(f"tokens_cut_at_{lim}") for lim in limits])


# Reference SQL (DuckDB) for the queries above.
TRUNCATE_SQL = """SELECT seq_id, input_ids[1:512] AS input_ids, len(input_ids[1:512])::INT AS n_tokens,
       CASE WHEN input_ids IS NOT NULL THEN len(input_ids) > 512 END AS was_truncated FROM token_seqs"""

_NUMBERED = """(SELECT seq_id, input_ids, row_number() OVER (ORDER BY seq_id) - 1 AS number FROM token_seqs
               WHERE tokenizer = 'bpe8k-a' AND input_ids IS NOT NULL)"""

PAD_SQL = f"""WITH n AS (SELECT *, number // 2 AS micro_batch FROM {_NUMBERED}),
w AS (SELECT *, max(len(input_ids)) OVER (PARTITION BY micro_batch) AS width FROM n)
SELECT seq_id, micro_batch::BIGINT AS micro_batch,
       list_concat(input_ids, list_transform(range(width - len(input_ids)), lambda i: 2)) AS input_ids,
       list_concat(list_transform(range(len(input_ids)), lambda i: 1), list_transform(range(width - len(input_ids)), lambda i: 0)) AS attention_mask
FROM w"""

LABELS_SQL = f"""WITH n AS (SELECT *, number // 2 AS micro_batch FROM {_NUMBERED}),
w AS (SELECT *, max(len(input_ids)) OVER (PARTITION BY micro_batch) AS width FROM n)
SELECT seq_id, list_concat(input_ids, list_transform(range(width - len(input_ids)), lambda i: -100)) AS labels FROM w"""

SEQUENCE_LENGTH_PROFILE_SQL = """SELECT tokenizer, count(*)::BIGINT AS n_seqs, count_if(input_ids IS NULL)::BIGINT AS n_null,
       coalesce(sum(len(input_ids)), 0)::BIGINT AS total_tokens, max(len(input_ids))::INT AS max_len,
       CASE WHEN count(input_ids) > 0 THEN sum(len(input_ids)) / count(input_ids) END AS mean_len,
       count_if(len(input_ids) > 512)::BIGINT AS n_over_512, count_if(len(input_ids) > 1024)::BIGINT AS n_over_1024,
       count_if(len(input_ids) > 2048)::BIGINT AS n_over_2048
FROM token_seqs GROUP BY tokenizer"""

TOKEN_TOP_K_SQL = """WITH c AS (SELECT tokenizer, id AS token_id, count(*) AS n
           FROM (SELECT tokenizer, unnest(input_ids) AS id FROM token_seqs WHERE input_ids IS NOT NULL) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tokenizer ORDER BY n DESC, token_id) AS rank FROM c)
SELECT tokenizer, rank::INT AS rank, token_id, n::BIGINT AS n, v.piece FROM r LEFT JOIN vocab v USING (token_id)
WHERE rank <= 100"""

SPECIAL_TOKEN_AUDIT_SQL = """WITH e AS (SELECT s.tokenizer, s.seq_id, s.n, s.pos, v.is_special FROM
        (SELECT tokenizer, seq_id, len(input_ids) AS n, unnest(input_ids) AS id, unnest(range(len(input_ids))) AS pos
         FROM token_seqs WHERE input_ids IS NOT NULL) s LEFT JOIN vocab v ON v.token_id = s.id),
p AS (SELECT tokenizer, seq_id, count_if(is_special AND pos < n - 1) AS inner_sp, count_if(is_special IS NULL) AS unk
      FROM e GROUP BY tokenizer, seq_id)
SELECT t.tokenizer, count(*)::BIGINT AS n_seqs, count_if(t.input_ids IS NULL)::BIGINT AS n_null,
       count_if(len(t.input_ids) = 0)::BIGINT AS n_empty,
       count_if(len(t.input_ids) > 0 AND t.input_ids[-1] = 2)::BIGINT AS n_ending_eos,
       count_if(coalesce(p.inner_sp, 0) > 0)::BIGINT AS n_inner_special, coalesce(sum(p.unk), 0)::BIGINT AS n_unknown_ids
FROM token_seqs t LEFT JOIN p USING (tokenizer, seq_id) GROUP BY t.tokenizer"""

TOKENIZATION_COVERAGE_SQL = """WITH r AS (SELECT tokenizer, record_id, count(*) AS k, count_if(input_ids IS NULL) AS nn,
                  record_id IN (SELECT record_id FROM qa_records) AS known FROM token_seqs GROUP BY tokenizer, record_id)
SELECT tokenizer, sum(k)::BIGINT AS n_seqs, count(*)::BIGINT AS n_records, count_if(k > 1)::BIGINT AS n_multi,
       coalesce(sum(CASE WHEN NOT known THEN k END), 0)::BIGINT AS n_orphan, sum(nn)::BIGINT AS n_null
FROM r GROUP BY tokenizer"""

PADDING_VS_PACKING_SQL = f"""WITH n AS (SELECT least(len(input_ids), 512) AS l, number FROM {_NUMBERED}),
b AS (SELECT unnest([1, 2, 4, 8]) AS batch_size),
m AS (SELECT batch_size, number // batch_size AS mb, count(*) AS k, max(l) AS w, sum(l) AS real FROM n, b GROUP BY ALL),
a AS (SELECT batch_size, sum(real) AS real_tokens, sum(k * w) AS padded_tokens, sum(k) AS n FROM m GROUP BY batch_size)
SELECT batch_size::INT AS batch_size, real_tokens::BIGINT AS real_tokens, padded_tokens::BIGINT AS padded_tokens,
       CASE WHEN padded_tokens > 0 THEN 1 - real_tokens / padded_tokens END AS pad_share,
       ceil((real_tokens + n) / 512)::BIGINT AS packed_blocks FROM a"""

DECODE_TOKEN_SEQS_SQL = """WITH e AS (SELECT seq_id, unnest(input_ids) AS id, unnest(range(len(input_ids))) AS pos
           FROM token_seqs WHERE len(input_ids) > 0),
j AS (SELECT e.seq_id, e.pos, v.piece, v.is_special, v.token_id IS NULL AS unknown FROM e LEFT JOIN vocab v ON v.token_id = e.id),
g AS (SELECT seq_id, CASE WHEN bool_or(unknown) THEN NULL
                          ELSE coalesce(string_agg(CASE WHEN NOT is_special THEN piece END, '' ORDER BY pos), '') END AS text
      FROM j GROUP BY seq_id)
SELECT t.seq_id, CASE WHEN t.input_ids IS NULL THEN NULL WHEN len(t.input_ids) = 0 THEN '' ELSE g.text END AS text
FROM token_seqs t LEFT JOIN g USING (seq_id)"""

SHUFFLE_EPOCHS_SQL = """WITH s AS (SELECT seq_id FROM token_seqs WHERE tokenizer = 'bpe8k-a' AND input_ids IS NOT NULL),
e AS (SELECT seq_id, epoch FROM s, range(3) t(epoch))
SELECT seq_id, epoch::INT AS epoch,
       (row_number() OVER (PARTITION BY epoch ORDER BY md5('42:' || epoch::VARCHAR || ':' || seq_id::VARCHAR), seq_id) - 1)::BIGINT
         AS position
FROM e"""

TRAINING_BATCHES_SQL = """WITH r AS (SELECT * FROM runs WHERE run_id = (SELECT min(run_id) FROM runs
                                                       WHERE max_steps > 0 OR num_epochs IS NOT NULL)),
s AS (SELECT seq_id, input_ids[1:(SELECT max_seq_length FROM r)] AS ids FROM token_seqs
      WHERE tokenizer = 'bpe8k-a' AND input_ids IS NOT NULL),
p AS (SELECT r.*, c.n, ceil(c.n / (batch_size * grad_accum)) AS spe FROM r, (SELECT count(*) AS n FROM s) c),
q AS (SELECT *, CASE WHEN max_steps > 0 THEN ceil(max_steps / spe) ELSE ceil(num_epochs) END AS epochs,
             CASE WHEN max_steps > 0 THEN max_steps ELSE ceil(num_epochs * spe) END AS last_step FROM p),
e AS (SELECT s.seq_id, s.ids, t.epoch FROM s, q, range(q.epochs::BIGINT) t(epoch)),
o AS (SELECT e.*, row_number() OVER (PARTITION BY epoch ORDER BY md5(q.seed::VARCHAR || ':' || epoch::VARCHAR || ':'
             || seq_id::VARCHAR), seq_id) - 1 AS position FROM e, q),
b AS (SELECT o.*, position // q.batch_size AS micro_batch, position % q.batch_size AS slot,
             epoch * q.spe + position // (q.batch_size * q.grad_accum) + 1 AS step, q.last_step FROM o, q),
w AS (SELECT *, max(len(ids)) OVER (PARTITION BY epoch, micro_batch) AS width FROM b WHERE step <= last_step)
SELECT epoch::INT AS epoch, position::BIGINT AS position, seq_id, micro_batch::BIGINT AS micro_batch, slot::INT AS slot,
       step::BIGINT AS step,
       list_concat(ids, list_transform(range(width - len(ids)), lambda i: 2)) AS input_ids,
       list_concat(list_transform(range(len(ids)), lambda i: 1), list_transform(range(width - len(ids)), lambda i: 0))
         AS attention_mask,
       list_concat(ids, list_transform(range(width - len(ids)), lambda i: -100)) AS labels
FROM w"""

PACK_BLOCKS_SQL = """WITH s AS (SELECT seq_id, list_append(input_ids, 2) AS seg FROM token_seqs
           WHERE tokenizer = 'bpe8k-a' AND input_ids IS NOT NULL),
o AS (SELECT seq_id, seg, coalesce(sum(len(seg)) OVER (ORDER BY seq_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
             AS start FROM s),
t AS (SELECT seq_id, unnest(seg) AS id, start + unnest(range(len(seg))) AS pos FROM o),
full_blocks AS (SELECT (count(*) // 512) AS k FROM t)
SELECT (pos // 512)::BIGINT AS block_id, list(id ORDER BY pos) AS input_ids, count(DISTINCT seq_id)::INT AS n_examples
FROM t WHERE pos // 512 < (SELECT k FROM full_blocks) GROUP BY pos // 512"""

HEAVY_HITTERS_SQL = """WITH c AS (SELECT tokenizer, id AS token_id, count(*) AS n
           FROM (SELECT tokenizer, unnest(input_ids) AS id FROM token_seqs WHERE input_ids IS NOT NULL) GROUP BY ALL),
t AS (SELECT *, sum(n) OVER (PARTITION BY tokenizer) AS total FROM c)
SELECT tokenizer, token_id, n::BIGINT AS approx_count FROM t WHERE n >= 0.005 * total"""
