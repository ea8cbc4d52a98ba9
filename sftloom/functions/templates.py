"""Prompt templates as Column expressions.

``concat`` returns null when any input is null, so a record missing its
question or answer never yields a half-filled example.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Instruction template of the training text: "<s>[INST] {q} [/INST] {a} </s>".
INST_OPEN = "<s>[INST] "
INST_CLOSE = " [/INST]"
INST_END = " </s>"
# Documented alternative: "### Human: {q}" newline "### Assistant: {a}".
HUMAN_PREFIX = "### Human: "
ASSISTANT_PREFIX = "### Assistant: "


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def format_inst(question, answer) -> Column:
    """``<s>[INST] {q} [/INST] {a} </s>`` with the values verbatim; null if either is null."""
    return F.concat(F.lit(INST_OPEN), _col(question), F.lit(INST_CLOSE + " "), _col(answer), F.lit(INST_END))


def format_human_assistant(question, answer) -> Column:
    """``### Human: {q}``, one newline, ``### Assistant: {a}``; null if either is null."""
    return F.concat(F.lit(HUMAN_PREFIX), _col(question), F.lit("\n" + ASSISTANT_PREFIX), _col(answer))


def format_prompt(question) -> Column:
    """Inference prompt ``<s>[INST] {q} [/INST]`` with no trailing space; a prefix of :func:`format_inst`."""
    return F.concat(F.lit(INST_OPEN), _col(question), F.lit(INST_CLOSE))
