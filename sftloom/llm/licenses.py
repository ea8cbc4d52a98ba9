"""Licence notices in texts, found with templates whose markup says what may vary.

A template is licence wording in lower case. ``[words]`` may be absent, and ``{n}`` stands for up to ``n``
words of any kind, such as a name. Each template becomes an automaton over words; a notice is accepted only
where all mandatory wording stands, in order and complete. All places of many texts advance through an
automaton together, one state at a time, so there is no loop over words.

Defined results for unusual rows: null and empty texts have no words and no labels; repeated rows are scanned
each; case, punctuation and white space never matter; a notice never spans two texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sftloom.llm import words
from sftloom.sources.tables import read_table

# Phrases that name a licence by themselves.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Whole licence texts, word for word but for what the markup leaves open.
MIT_TEXT = """
permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation
files the software to deal in the software without restriction including without limitation the rights to use copy modify
merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is
furnished to do so subject to the following conditions the above copyright notice and this permission notice
[including the next paragraph] shall be included in all copies or substantial portions of the software the software is
provided as is without warranty of any kind express or implied including but not limited to the warranties of
merchantability fitness for a particular purpose and noninfringement in no event shall {8} be liable for any claim damages
or other liability whether in an action of contract tort or otherwise arising from out of or in connection with the
software or the use or other dealings in the software
"""
BSD_TEXT = """
redistribution and use in source and binary forms with or without modification are permitted provided that the following
conditions are met [1] redistributions of source code must retain the above copyright notice this list of conditions and the
following disclaimer [2] redistributions in binary form must reproduce the above copyright notice this list of conditions and
the following disclaimer in the documentation and or other materials provided with the distribution
[[3] neither the name of {8} nor the names of its contributors may be used to endorse or promote products derived from this
software without specific prior written permission] this software is provided by {8} as is and any express or implied
warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are
disclaimed in no event shall {8} be liable for any direct indirect incidental special exemplary or consequential damages
including but not limited to procurement of substitute goods or services loss of use data or profits or business interruption
however caused and on any theory of liability whether in contract strict liability or tort including negligence or otherwise
arising in any way out of the use of this software even if advised of the possibility of such damage
"""
ISC_TEXT = """
permission to use copy modify and [or] distribute this software for any purpose with or without fee is hereby granted provided
that the above copyright notice and this permission notice appear in all copies the software is provided as is and {8}
disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness in no
event shall {8} be liable for any special direct indirect or consequential damages or any damages whatsoever resulting from
loss of use data or profits whether in an action of contract negligence or other tortious action arising out of or in
connection with the use or performance of this software
"""

# Notices and texts by label.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license [version 2 0]"),
    ("apache-2.0", "apache license version 2 0"),
    ("mit", "[released] under the [terms of the] mit license"),
    ("mit", MIT_TEXT),
    ("bsd", BSD_TEXT),
    ("isc", ISC_TEXT),
    ("bsd", "licensed under the [{2}] bsd license"),
    ("gpl-2.0", "gnu general public license [as published by the free software foundation] [either] version 2"),
    ("gpl-3.0", "gnu general public license [as published by the free software foundation] [either] version 3"),
    ("lgpl", "gnu lesser general public license"),
    ("mpl-2.0", "mozilla public license [v] [version] 2 0"),
    ("cc-by-4.0", "[creative commons] cc by 4 0"),
    ("cc-by-nc-4.0", "cc by nc 4 0"),
    ("cc-by-sa-4.0", "cc by sa 4 0"),
    ("cc-by-4.0", "licensed under a creative commons attribution 4 0 [international] license"),
    ("copyright", "copyright [c] {8} all rights reserved"),
]

# One automaton: for each state its moves (word hash, next state); a hash of None takes any word, and a move
# without a word is written with the hash 0. States are numbered so that moves only go up; the last accepts.
Automaton = list[list[tuple[int | None, int]]]


def _word_hash(word: str) -> int:
    data = np.frombuffer(word.encode(), np.uint8)
    return int(words.hash_words(data, np.array([0]), np.array([len(data)]))[0])


def compile_template(template: str) -> Automaton:
    """The automaton of one template."""
    states: Automaton = [[]]
    optional: list[int] = []
    for part in re.findall(r"\[|\]|\{\d+\}|[^\s\[\]{}]+", template):
        if part == "[":
            optional.append(len(states) - 1)
        elif part == "]":
            states[optional.pop()].append((0, len(states) - 1))
        elif part[0] == "{":
            begin, n = len(states) - 1, int(part[1:-1])
            for i in range(n):
                states[-1].append((None, len(states)))
                states.append([])
            for i in range(n):
                states[begin + i].append((0, begin + n))
        else:
            states[-1].append((_word_hash(part), len(states)))
            states.append([])
    if optional:
        raise ValueError(f"an optional region is not closed: {template}")
    return states


def find_matches(automaton: Automaton, hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and end of every match (the longest from each first word), never across texts."""
    heads: set[int | None] = set()
    reach = {0}
    for state, moves in enumerate(automaton):
        if state in reach:
            heads |= {h for h, _ in moves if h != 0}
            reach |= {to for h, to in moves if h == 0}
    begin = np.arange(len(hashes)) if None in heads else np.flatnonzero(np.isin(hashes, np.array(list(heads), np.uint64)))
    at: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in automaton]
    at[0].append((begin, begin))
    for state, moves in enumerate(automaton):
        if not at[state] or not moves:
            continue
        start, here = (np.concatenate(x) for x in zip(*at[state]))
        start, here = np.unique(np.stack([start, here]), axis=1)
        inside = here < len(hashes)
        inside[inside] = text[here[inside]] == text[start[inside]]
        for wanted, to in moves:
            if wanted == 0:
                at[to].append((start, here))
                continue
            ok = inside.copy()
            if wanted is not None:
                ok[inside] = hashes[here[inside]] == np.uint64(wanted)
            if ok.any():
                at[to].append((start[ok], here[ok] + 1))
    if not at[-1]:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    start, end = (np.concatenate(x) for x in zip(*at[-1]))
    order = np.lexsort((-end, start))
    start, end = start[order], end[order]
    longest = np.append(True, start[1:] != start[:-1]) & (end > start)
    return start[longest], end[longest]


def scan_licenses(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ("doc_id",),
                  phrases: dict[str, str] | None = None, templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Columns ``keep`` of every row and what its text says about licences.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: number and first and last place of the phrases;
    ``base_labels`` of the phrases and ``labels`` with those of the templates; ``score``: the share of the
    text's words that belong to licence wording.
    """
    base = [(label, compile_template(phrase)) for phrase, label in (PHRASES if phrases is None else phrases).items()]
    more = [(label, compile_template(t)) for label, t in (TEMPLATES if templates is None else templates)]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.slices(batches, "_text"):
            data, offsets = words.text_bytes(batch.column("_text"))
            data = words.LOWER[data]
            starts, ends, first = words.split_words(data, offsets, words.ALPHANUMERIC)
            hashes, text_no, rows = words.hash_words(data, starts, ends), words.text_of(first), batch.num_rows
            n_words, n_base = np.diff(first), np.zeros(rows, np.int64)
            low, high = np.full(rows, len(hashes), np.int64), np.full(rows, -1, np.int64)
            labels: list[tuple[set, set]] = [(set(), set()) for _ in range(rows)]
            cover = np.zeros(len(hashes) + 1, np.int64)
            for i, (label, automaton) in enumerate(base + more):
                start, end = find_matches(automaton, hashes, text_no)
                at = text_no[start]
                np.add.at(cover, start, 1)
                np.add.at(cover, end, -1)
                if i < len(base):
                    n_base += np.bincount(at, minlength=rows)
                    np.minimum.at(low, at, start - first[at])
                    np.maximum.at(high, at, start - first[at])
                for row in np.unique(at).tolist():
                    labels[row][1].add(label)
                    if i < len(base):
                        labels[row][0].add(label)
            covered = np.bincount(text_no, np.cumsum(cover)[:-1] > 0, rows) if len(hashes) else np.zeros(rows)
            none = n_base == 0
            out = [pa.array(n_words.astype(np.int64)), pa.array(n_base), pa.array(low, mask=none), pa.array(high, mask=none),
                   pa.array([",".join(sorted(a)) for a, _ in labels], pa.string()),
                   pa.array([",".join(sorted(b)) for _, b in labels], pa.string()), pa.array(covered / np.maximum(n_words, 1))]
            yield pa.RecordBatch.from_arrays([*(batch.column(i) for i in range(len(keep))), *out], [*keep, *names])

    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
    schema = ", ".join([*(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep),
                        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"])
    return docs.select(*keep, F.col(text).alias("_text")).mapInArrow(scan, schema)


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence labels of every document and where its licence phrases stand."""
    return scan_licenses(read_table(spark, tables_dir, "documents"))
