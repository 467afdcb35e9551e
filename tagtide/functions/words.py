"""Tokenize text into words and search tokens, and detect blank lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from tagtide.functions.terms import is_entity_name

# Patterns for words, blank lines and non-prose tokens (hashtags, mentions and links).
_WORD_PATTERN = r"[a-zA-Z']+"
_UNICODE_WORD_PATTERN = r"[\p{L}\p{M}']+"
_BLANK_PATTERN = r"^[\x00-\x20]*\z"
_ENTITY_OR_LINK_PATTERN = r"(?:#|@|http)\S*"
# The characters that the dashboard's search box treats as part of a token.
_SEARCH_TOKEN_PATTERN = r"[a-zA-Z0-9#@]+"
_SEARCH_TOKEN_WITH_UNDERSCORE_PATTERN = r"[a-zA-Z0-9#@_]+"


def _extract_matches(text: Column | str, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _strip_entities_and_links(text: Column | str) -> Column:
    return regexp_replace(coalesce(text, lit("")), _ENTITY_OR_LINK_PATTERN, "")


def words(text: Column | str) -> Column:
    """Extract sequences of ASCII letters and apostrophes, preserving case."""
    return _extract_matches(text, _WORD_PATTERN)


def is_blank(line: Column) -> Column:
    """Check whether a line contains only spaces and control characters."""
    return line.rlike(_BLANK_PATTERN)


def extract_keywords(text: Column | str) -> Column:
    """Extract distinct lower-cased `words`, excluding hashtags, mentions and links."""
    return array_distinct(
        transform(words(_strip_entities_and_links(text)), lambda word: lower(word))
    )


def extract_plain_words(text: Column | str) -> Column:
    """Extract lower-cased Unicode words for models, excluding hashtags, mentions and links."""
    return _extract_matches(
        lower(_strip_entities_and_links(text)), _UNICODE_WORD_PATTERN
    )


def extract_search_tokens(text: Column | str, normalize: bool = False) -> Column:
    """Extract the distinct hashtags and mentions from a search query.

    By default, case is preserved and `_` ends a token, so `#Tag` and `@a_b` miss their entities.
    `normalize` keeps `_` and lower-cases tokens to match how entities are stored.
    """
    if normalize:
        tokens = transform(
            _extract_matches(text, _SEARCH_TOKEN_WITH_UNDERSCORE_PATTERN),
            lambda token: lower(token),
        )
    else:
        tokens = _extract_matches(text, _SEARCH_TOKEN_PATTERN)
    return array_distinct(F.filter(tokens, is_entity_name))
