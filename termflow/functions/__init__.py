"""Column helpers shared by the operators and jobs."""

from termflow.functions.text import (
    bracket_list,
    field,
    first_field,
    is_utf8,
    parse_int_strict,
    parse_int_table,
    quote_regex,
    split_keep_empty,
    table_text,
    text_or_null_word,
    utf8_text,
    whitespace_tokens,
)

__all__ = [
    "bracket_list",
    "field",
    "first_field",
    "is_utf8",
    "parse_int_strict",
    "parse_int_table",
    "quote_regex",
    "split_keep_empty",
    "table_text",
    "text_or_null_word",
    "utf8_text",
    "whitespace_tokens",
]
