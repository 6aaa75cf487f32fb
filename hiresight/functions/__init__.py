"""Column expressions: text, parsing and cleaning, all built from Spark built-ins."""

from hiresight.functions.parse import (
    decimal_or_null,
    is_plain_decimal,
    parse_boolean,
    salary_mean,
)
from hiresight.functions.text import (
    collapse_whitespace,
    normalise_title,
    replace_newlines,
    resolve_escapes,
    split_on_space,
    split_on_space_trailing_dropped,
    split_on_whitespace,
    text_length,
)

__all__ = [
    "collapse_whitespace", "decimal_or_null", "is_plain_decimal",
    "normalise_title", "parse_boolean", 
    "replace_newlines", "resolve_escapes", "salary_mean",
    "split_on_space", "split_on_space_trailing_dropped", "split_on_whitespace",
    "text_length",
]
