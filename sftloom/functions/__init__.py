"""Column expressions: prompt templates, token-array helpers and JSON value access."""

from sftloom.functions.templates import format_human_assistant, format_inst, format_prompt

__all__ = ["format_inst", "format_human_assistant", "format_prompt"]
