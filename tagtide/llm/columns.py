"""Text column expressions shared by several operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    lit,
    regexp_count,
    regexp_extract_all,
    transform,
    translate,
)

# In Java regexes, whitespace covers only space and control characters from tab to carriage return.
WORD_PATTERN = r"\S+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def extract_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Return all matches of `pattern`, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def count_matches(text: Column, pattern: str = WORD_PATTERN) -> Column:
    """Count the matches of `pattern`."""
    return regexp_count(text, lit(pattern)).cast("long")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass the result to `body`.

    An expression referenced in a higher-order function's lambda is otherwise re-evaluated for
    every element, making the cost quadratic in the text length.
    """
    return transform(array(value), lambda x: body(x))[0]
