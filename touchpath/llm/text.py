"""Column expressions for text tokenization and normalization."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    when,
)

# Space, tab, line feed, vertical tab, form feed and carriage return separate words.
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, dropping null ids and replacing null text with an empty string."""
    docs_with_id = docs.where(col("doc_id").isNotNull())
    return docs_with_id.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text"), *extra_cols
    )


def words(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Extract all words from a text, in order."""
    return regexp_extract_all(text, lit(pattern), 0)


def word_count(text: Column | str, pattern: str = WORD_PATTERN) -> Column:
    """Count the words in a text."""
    return regexp_count(text, lit(pattern)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, rf"{WHITESPACE_PATTERN}{{2,}}|[\x09-\x0D]", " "))


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
