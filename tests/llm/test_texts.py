"""Corpus operators on small made-up texts, against plain reference computations."""

import os
import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from sftloom.llm import (byte_pairs, fingerprints, inner_products, licenses, line_templates, near_duplicates, packing, quality,
                         repeated_text, suffix_arrays, toxicity)

SCHEMA = "doc_id long, text string, lang string, score double, _text string"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdeéöst") for _ in range(rng.randint(1, 9))) for _ in range(n))


def odd_texts():
    """Made-up texts: copies, near copies, shared passages, nulls, empty, blank, one-word and long ones."""
    base, passage = prose(1, 80), prose(2, 60)
    words = base.split()
    edited = " ".join([*words[:40], "changed", *words[41:]])
    return [base, base, edited, " ".join(words[:79]), None, "", "  \n", "one", "ONE", passage + "\n" + prose(3, 30), prose(4, 30) + "\n" + passage,
            prose(5, 4000), "a" * 5000, "it's 12 o'clock\n\n  <|endoftext|> 'll", passage]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, float(i), "clash") for i, t in enumerate(odd_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id").cache()


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_encoding_equals_tiktoken_and_decodes_to_the_text(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    reference = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_pairs.load_merges(path).pieces, special_tokens={})
    encoded = byte_pairs.encode(docs, path)
    decoded = {r.doc_id: bytes(r.decoded) for r in byte_pairs.decode(encoded, path).collect()}
    for row in encoded.collect():
        text = odd_texts()[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == reference.encode_ordinary(text)
        assert decoded[row.doc_id] == text.encode()


def test_packing_places_every_id_once_and_fills_sequences(docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    pieces = packing.pack(docs, path, capacity=128, piece=32).collect()
    for i, text in enumerate(odd_texts()):
        mine = sorted((p for p in pieces if p.doc_id == i), key=lambda p: p.start)
        assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        ids = np.concatenate([np.frombuffer(p.token_ids, "<u4") for p in mine]).tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in {p.sequence_id for p in pieces}:
        inside = sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset)
        assert [p.offset for p in inside] == np.cumsum([0, *(p.length for p in inside)])[:-1].tolist()
        assert sum(p.length for p in inside) <= 128


def test_differencing_gives_nearly_equal_parts():
    sizes = np.random.default_rng(3).integers(1, 257, 2000)
    sums = np.bincount(packing.divide(sizes, 250), sizes)
    assert len(sums) == 250 and sums.max() - sums.min() <= 8
    assert np.bincount(packing.pack_group(sizes, 1024), sizes).max() <= 1024


def shingles(text):
    table = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = (text or "").translate(table).split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copies_equal_brute_force(docs):
    sets = [shingles(t) for t in odd_texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for i, j in combinations(range(len(sets)), 2):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                root[i] = root[j] = min(root[i], root[j])
    found = {r.doc_id: r for r in near_duplicates.near_copy_groups(docs).collect()}
    assert [(found[i].n_shingles, found[i].component_id, found[i].kept) for i in range(len(sets))] == [
        (len(s), root[i], root[i] == i) for i, s in enumerate(sets)]
    left = near_duplicates.drop_near_copies(docs, 85)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(root)


def test_repeated_rows_and_shared_ids_keep_their_text(spark):
    copied, alone = prose(20, 90), prose(21, 90)
    edited = " ".join([*alone.split()[:89], "changed"])
    # Made-up ids: 2 is repeated, 7 stands on a copy of 1 and on a text of its own, which 9 nearly copies; two rows have none.
    rows = [(1, copied), *[(2, prose(22, 90))] * 3, (7, copied), (7, alone), (9, edited), (None, copied), (None, prose(23, 90))]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    left = near_duplicates.drop_near_copies(docs)
    whole = Counter([(1, copied), (2, prose(22, 90)), (7, alone), (None, prose(23, 90))])
    assert Counter(map(tuple, left.collect())) == whole
    assert Counter(map(tuple, repeated_text.drop_repeats(left).collect())) == whole


def test_similarity_estimate_is_close():
    rng = np.random.default_rng(5)
    a = rng.integers(1, 1 << 62, 1000).astype(np.uint64)
    sets = [np.sort(a[:800]), np.sort(a[100:900]), np.sort(a[700:])]
    registers = near_duplicates.sketch(np.concatenate(sets), np.cumsum([0, *map(len, sets)]))
    size = np.array([len(s) for s in sets])
    estimate = near_duplicates.estimate_similarity(registers, registers, size, size)
    exact = [[len(np.intersect1d(x, y)) / len(np.union1d(x, y)) for y in sets] for x in sets]
    assert np.abs(estimate - exact).max() < 0.15


@pytest.mark.parametrize("frequent", [20_000, 1])
def test_repeated_passages_equal_brute_force(docs, frequent):
    texts = [(t or "").encode() for t in odd_texts()]
    count = Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    for row in repeated_text.cut_repeats(docs, frequent=frequent).collect():
        text = texts[row.doc_id]
        gone = [False] * len(text)
        for i in range(len(text) - 199):
            if count[text[i:i + 200]] > 1:
                gone[i:i + 200] = [True] * 200
        assert bytes(row.kept) == bytes(b for b, g in zip(text, gone) if not g)
        assert (row.n_bytes, row.n_removed) == (len(text), sum(gone))
        assert row.n_spans == sum(g and not before for g, before in zip(gone, [False, *gone]))


@pytest.mark.parametrize("frequent", [20_000, 2])
def test_one_occurrence_of_a_passage_can_stay(spark, frequent):
    passages = [prose(900 + i, 60) for i in range(4)]
    texts = [f"{prose(910 + i, 30)} {passages[i % 4]} {prose(940 + i, 30)}" for i in range(20)]
    texts += [passages[0] + " " + passages[0], passages[1][:250] + passages[2][-250:], "-" * 900, "\u00e9" * 300, passages[3]]
    rows = [*enumerate(texts), (0, texts[0]), (90, None), (91, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    out = repeated_text.drop_repeats(docs, keep_first=True, frequent=frequent).distinct().collect()
    kept = {r.doc_id: r.text for r in out}
    assert len(kept) == len(out) == len(texts) + 2 and kept[90] == "" and kept[91] == "short"
    assert [sum(t.count(p) for t in kept.values()) for p in passages] == [1] * 4
    seen = Counter(t.encode()[i:i + 200] for t in texts for i in range(len(t.encode()) - 199))
    left = Counter(s for t in kept.values() for i in range(len(t.encode()) - 199) if (s := t.encode()[i:i + 200]) in seen)
    assert max(left.values()) == 1
    # Letters beside a passage that happen to agree in two texts belong to it.
    assert all(kept[i].startswith(prose(910 + i, 30)[:-5]) and kept[i].endswith(prose(940 + i, 30)[5:]) for i in range(20))


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(0)
    for _ in range(60):
        text = np.append(rng.integers(1, rng.integers(2, 6), rng.integers(1, 60)), 0).astype(np.uint16)
        order = suffix_arrays.suffix_array(text, 1000, suffix_arrays.RollingHash(text))
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


@pytest.mark.parametrize("in_place", [1000, 0])
def test_boilerplate_goes_and_copies_stay(spark, in_place):
    lines = [(i, f"{prose(100 + i, 12)}\nPage {i} of 12\n{prose(200 + i, 12)}") for i in range(8)]
    copies = [(100 + i, prose(7, 20) + "\n" + prose(8, 20)) for i in range(9)]
    docs = spark.createDataFrame([*lines, *copies, (200, None), (201, "")], "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs, in_place=in_place).collect()}
    assert all("Page" not in out[i] and out[i].count("\n") == 1 for i in range(8))
    assert all(out[i] == t for i, t in copies) and out[200] is None and out[201] == ""


def test_boilerplate_goes_among_copies_and_under_long_headers(spark):
    footer, header, edited = "Subscribe to our letter", prose(30, 30), prose(31, 150).split()
    copies = [(i, f"{prose(32, 40)}\n{footer}") for i in range(60)]
    often = [(100 + i, "\n".join([prose(300 + i, 40), *[footer] * 6])) for i in range(8)]
    headed = [(200 + i, f"{header}\n{prose(400 + i, 20)}") for i in range(12)]
    near = []
    for i in range(40):
        words = [*edited[:3 * i], f"changed{'abcdefghij'[i % 10]}", *edited[3 * i + 1:]]
        near.append((300 + i, "\n".join(" ".join(words[k:k + 30]) for k in range(0, 150, 30))))
    docs = spark.createDataFrame([*copies, *often, *headed, *near], "doc_id long, text string")
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(docs).collect()}
    assert all(out[i] == t.split("\n")[0] for i, t in [*copies, *often])
    assert all(out[i] == t.split("\n")[1] for i, t in headed)
    assert all(out[i] == t for i, t in near)


def test_short_boilerplate_lines_go_when_they_recur_more(spark):
    rows = [(i, "\n".join([prose(500 + i, 20), "Advertisement", *["Read more"] * (i < 30), *["Well then"] * (i < 20), *["Indeed"] * (i < 100)]))
            for i in range(130)]
    out = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(out[i] == "\n".join(x for x in t.split("\n") if x not in ("Advertisement", "Read more")) for i, t in rows)


@pytest.mark.parametrize("n", [100, 1000, 10_000])
def test_everyday_sentences_stay_at_any_size_and_boilerplate_goes(spark, n):
    rng = random.Random(n)
    subjects, verbs, things = ("I We You They He She Anna Tom".split(), "like saw want had lost sold made".split(), "it tea cats bread work music rain books snow".split())
    names = [prose(7000 + i, 1) for i in range(40)]
    rows = []
    for i in range(n):
        said = f"{rng.choice(subjects)} {rng.choice(verbs)} {rng.choice(things)}"
        notice = f"This message was written by {rng.choice(names)} for members of our reading club" if i % 10 == 0 else prose(8000 + i, 9)
        rows.append((i, f"{said}\n{notice}", said, i % 10 == 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, said string, notice boolean")
    out = line_templates.drop_recurring_lines(docs).collect()
    assert sum(r.said not in r.text for r in out) <= 0.001 * n
    assert all(("\n" in r.text) != r.notice for r in out if r.said in r.text)


def test_lines_that_differ_in_one_name_share_a_template(spark):
    rows = [(i, f"{prose(600 + i, 30)}\nWith kind regards from {name} and the whole team") for i, name in enumerate(["Ada", "Bo", "Cem", "Dee", "Eli", "Fay", "Gus", "Hal", "Ida", "Jo"])]
    out = line_templates.drop_recurring_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.text for r in out} == {t.split("\n")[0] for _, t in rows}


def test_licence_templates(spark):
    texts = ["Licensed under the Apache License, Version 2.0.", "licensed under the apache license", "Licensed under CC BY-NC 4.0.", "cc", "by", None,
             "Copyright (c) 2020 Some One. All rights reserved.", "apache licence", "GNU General Public License. general public license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    assert [found[i].labels for i in range(9)] == ["apache-2.0", "apache-2.0", "cc-by,cc-by-nc-4.0", "", "", "", "copyright,reserved", "", "gpl"]
    assert (found[8].n_base, found[8].first_word, found[8].last_word, found[3].first_word) == (2, 1, 4, None)


def test_whole_licence_texts_need_all_their_wording(spark):
    def filled(template, name="Some One", optional=True):
        template = template if optional else re.sub(r"\[\[3\][^\]]*\]|\[[^\[\]]*\]", "", template)
        return re.sub(r"\{\d+\}", name, template.replace("[", " ").replace("]", " ")).upper()

    whole = [filled(t, optional=o) for t in (licenses.MIT_TEXT, licenses.BSD_TEXT, licenses.ISC_TEXT) for o in (True, False)]
    # Made-up terms: the end differs, a condition is added, or the text is cut short.
    other = [whole[0].replace("OTHER DEALINGS", "SALE"), whole[1].replace("SUBJECT TO", "ONCE AND SUBJECT TO"), whole[2][:-20], whole[4].rsplit(" ", 3)[0]]
    docs = spark.createDataFrame(list(enumerate(["Foreword. " + t + " Afterword." for t in whole] + other)), "doc_id long, text string")
    found = {r.doc_id: r.labels for r in licenses.scan_licenses(docs).collect()}
    assert [found[i] for i in range(10)] == ["mit", "mit", "bsd", "bsd", "isc", "isc", "", "", "", ""]


def test_licence_phrases_equal_a_plain_loop(spark):
    rng = random.Random(9)
    parts = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "CC BY", "General Public License", "All rights reserved", "é"]
    texts = ["".join(rng.choice(parts) + rng.choice([" ", "-", ".\n"]) for _ in range(rng.randint(0, 60))) for _ in range(200)]
    found = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        tokens = re.findall(r"[a-z0-9é]+", text.lower())
        at = [(k, label) for phrase, label in licenses.PHRASES.items() for k in range(len(tokens)) if tokens[k:k + len(phrase.split())] == phrase.split()]
        places = [k for k, _ in at]
        assert (found[i].n_words, found[i].n_base, found[i].first_word, found[i].last_word, found[i].base_labels) == (
            len(tokens), len(at), min(places, default=None), max(places, default=None), ",".join(sorted({label for _, label in at})))


def test_toxicity_learns_words_of_the_labelled_texts(spark):
    # Made-up insults stand in for toxic wording.
    rows = [(i, prose(i, 40) + (" vilewort" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    examples = spark.createDataFrame(rows, "doc_id long, text string, label int")
    model = toxicity.train_toxicity(examples.where("doc_id < 300"))
    scores = {r.doc_id: r.score for r in toxicity.score_toxicity(examples, model).collect()}
    assert min(scores[i] for i in range(300, 400, 4)) > max(scores[i] for i in range(300, 400) if i % 4)
    empty = toxicity.train_toxicity(examples.limit(0))
    assert toxicity.score_toxicity(examples, empty).agg(F.max("score")).first()[0] < 0.01


def test_quality_keeps_good_texts(spark):
    rows = [(i, prose(i, 60) if i % 5 else " ".join(w.upper() + "!!" for w in prose(i, 60).split()), int(i % 5 > 0)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (999, None, None), (None, "", None)], "doc_id long, text string, quality int")
    model = quality.train_quality(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"))
    kept = {r.doc_id: r.kept for r in quality.resample(docs, model).collect()}
    assert all(kept[i] == bool(i % 5) for i in range(300)) and kept[999]
    sampled = quality.train_quality(docs.select("doc_id", "text"), docs.where("doc_id < 200").select("doc_id", "quality"), max_labelled=100)
    assert sum(r.kept == bool(r.doc_id % 5) for r in quality.resample(docs.where("doc_id < 300"), sampled).collect()) > 290
    unlabelled = quality.train_quality(docs.select("doc_id", "text"), docs.limit(0).select("doc_id", "quality"))
    assert quality.resample(docs, unlabelled).where("not kept").count() == 0


def test_quality_draws_a_stated_share_and_chance_decides_in_the_middle(spark):
    # Made-up junk fills a growing part of the texts from 300 on; the last is a clean one many times over.
    def mixed(i, junk, n=60):
        return " ".join(w.upper() + "!!" if k % 20 < junk else w for k, w in enumerate(prose(i, n).split()))

    rows = [(i, mixed(i, 0 if i % 2 else 20), i % 2) for i in range(300)] + [(i, mixed(i, i % 20), None) for i in range(300, 700)]
    rows += [(700, mixed(1, 0), None), (701, " ".join([mixed(1, 0)] * 50), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    kept, weight = [], {}
    for seed in (1, 2):
        model = quality.train_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), share=0.5, seed=seed)
        found = quality.resample(docs, model).collect()
        kept.append({r.doc_id for r in found if r.kept})
        weight = {r.doc_id: r.log_weight for r in found}
    assert all(340 <= len(k) <= 351 for k in kept)
    assert len(kept[0] ^ kept[1]) >= 20 and not any(i in k for k in kept for i in range(0, 300, 2))
    assert abs(weight[701] - weight[700]) < 2 < weight[701] - weight[0]


def test_fingerprints_follow_edits(spark, docs):
    prints = {r.doc_id: r.fingerprint for r in fingerprints.add_fingerprints(docs.select("doc_id", "text")).collect()}
    assert prints[0] == prints[1] and prints[4] == prints[5] == "0:"
    assert fingerprints.compare(prints[0], prints[2])[0] > 0.4 > 0.1 > fingerprints.compare(prints[0], prints[11])[0]
    table = spark.createDataFrame(list(prints.items()), "doc_id long, fingerprint string")
    assert (1, 0) in {(r.doc_id, r.near_id) for r in fingerprints.near_copies(table).collect()}


def test_fingerprints_recover_from_an_inserted_line():
    texts = ["\n".join(prose(1000 * i + k, 12) for k in range(400)) for i in range(1, 9)]
    own = fingerprints.fingerprints_of(pa.array(texts))
    longer = fingerprints.fingerprints_of(pa.array(["A new line\n" + t for t in texts]))
    assert np.median([fingerprints.compare(a, b)[0] for a, b in zip(own, longer)]) > 0.6
    assert max(fingerprints.compare(a, b)[0] for a, b in zip(own, own[1:])) < 0.1


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.integers(-300, 300, 8).tolist()) for i in range(300)] + [(300 + i, [50] * 8) for i in range(20)]
    vectors = spark.createDataFrame([*rows, (900, None), (901, [1, None])], "vec_id long, vector array<long>")
    got = inner_products.top_products(vectors.where("vec_id % 50 = 0"), vectors).collect()
    for query, vector in rows[::50]:
        best = sorted((-int(np.dot(vector, v)), i) for i, v in rows if i != query)[:5]
        assert [(-r.score, r.vec_id) for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == query] == best


def test_empty_tables(spark, docs, tokenizers):
    none = docs.limit(0)
    ranks = os.path.join(tokenizers, "byte_bpe_multi_50k.tiktoken")
    for out in (byte_pairs.decode(byte_pairs.encode(none, ranks), ranks), packing.pack(none, os.path.join(tokenizers, "byte_bpe_50k.json")),
                near_duplicates.near_copy_groups(none), repeated_text.cut_repeats(none), line_templates.drop_recurring_lines(none),
                licenses.scan_licenses(none), fingerprints.add_fingerprints(none)):
        assert out.count() == 0
