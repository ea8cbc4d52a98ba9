"""Repairs against a search through all edits of short conversations. All turns are made up for the tests."""

import itertools
import random
import re

import pytest

from sftloom.llm import conversation_repair
from sftloom.llm.conversation_repair import repair_conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost int"
INSERTIONS = ["", "u", "a", "ua", "au"]


def cheapest(initials, faults):
    """Least (cost, letters) over all edits with up to two insertions at each place."""
    best = None
    ways = [[("", "D", 3)] + ([] if f in "bd" else [(i, "K", f == "t"), ("u", "R", 2 + (f == "t")), ("a", "R", 2 + (f == "t"))])
            for i, f in zip(initials, faults)]
    for edits in itertools.product(*ways):
        for gaps in itertools.product(INSERTIONS, repeat=len(edits) + 1):
            if re.fullmatch("(s?(ua)+)?", gaps[0] + "".join(e[0] + g for e, g in zip(edits, gaps[1:]))):
                letters = "I" * len(gaps[0]) + "".join(e[1] + "I" * len(g) for e, g in zip(edits, gaps[1:]))
                found = (sum(e[2] for e in edits) + 2 * sum(map(len, gaps)), letters)
                best = found if best is None else min(best, found)
    return best


def by_hand(rows):
    """Report of one conversation from its (turn, role, text) in order."""
    seen, faults = set(), ""
    for _, role, text in rows:
        shown = (text or "").rstrip(" \t\n\x0b\x0c\r")
        faults += "b" if not shown else "d" if (role, text) in seen else "." if shown[-1] in ".!?" else "t"
        seen.add((role, text))
    initials = "".join(r[:1] if r and r[0] in "sua" else "x" for _, r, _ in rows)
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    return gaps, *map(faults.count, "bdt"), illegal, *cheapest(initials, faults)


@pytest.mark.parametrize("span_bits", [conversation_repair.SPAN_BITS, 0])
def test_equals_a_search_through_all_edits(spark, monkeypatch, span_bits):
    monkeypatch.setattr(conversation_repair, "SPAN_BITS", span_bits)
    rng = random.Random(5)
    talks = {i: [(rng.choice([2 * k, 2 * k + 1]), rng.choice(["user", "assistant", "system", "tool"]), rng.choice(["Yes.", "No", " ", "Why?\n"]))
                 for k in range(rng.randint(1, 3))] for i in range(60)}
    talks[100] = [(None, "user", "Go on."), (None, None, None)]
    rows = [(i, *t, "clash", 7) for i, talk in talks.items() for t in talk] + [(None, 1, "user", "lost", None, None)]
    talks[100] = [(None, None, None), (None, "user", "Go on.")]
    repair = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert {r[0]: tuple(r)[1:] for r in repair.report.collect()} == {i: by_hand(talk) for i, talk in talks.items()}


def test_repaired_turns_are_sound_and_keep_their_texts(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "assistant", "Hello."), (1, 2, "user", "Thanks."), (2, 0, "user", "Hi."), (2, 1, "user", "Hi."),
            (3, 0, "tool", "  "), (4, 0, "user", "Ask."), (4, 1, "assistant", "Tell.")]
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    turns = sorted(tuple(r) for r in repair.turns.collect())
    assert [t for t in turns if t[0] == 1] == [(1, 0, "system", "Be kind.", "K"), (1, 1, "user", "", "I"), (1, 2, "assistant", "Hello.", "K"),
                                              (1, 3, "user", "Thanks.", "K"), (1, 4, "assistant", "", "I")]
    assert [t[1:] for t in turns if t[0] == 2] == [(0, "user", "Hi.", "K"), (1, "assistant", "", "I")]
    assert not [t for t in turns if t[0] == 3]
    assert [t[4] for t in turns if t[0] == 4] == ["K", "K"]


def test_a_long_conversation_is_parsed_in_spans(spark):
    # Every turn of the user stands twice; the repeats must go.
    rows = [(1, 3 * i + k, role, f"{i} {'x' * (i % 3)}.") for i in range(4000) for k, role in enumerate(["user", "user", "assistant"])]
    repair = repair_conversations(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string").repartition(8))
    report = repair.report.first()
    assert (report.gaps, report.duplicate, report.illegal, report.cost, report.audit) == (0, 4000, 4000, 12000, "KDK" * 4000)
    assert repair.turns.count() == 8000


def test_no_turns_give_no_rows(spark):
    repair = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert repair.report.count() == repair.turns.count() == 0
