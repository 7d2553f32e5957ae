"""Detect benchmark text in a corpus with a prefix-filtered set similarity join, using only built-in functions.

A passage of a benchmark item is a set of word shingles. A document window of the same length
contains the passage if it has enough of those shingles. With the shingles ordered by ascending corpus
frequency, any such window must include one from a short prefix of that order (Chaudhuri et al.,
"A Primitive Operator for Similarity Joins in Data Cleaning", 2006). So only prefixes are joined,
length and position filters limit where a window can start, and each candidate is verified against its words.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    arrays_zip,
    asc_nulls_first,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from touchpath.llm.steps import broadcast_if_small, only, without
from touchpath.llm.text import ascii_lower, select_texts, word_count, words
from touchpath.operators.skew import many_to_many_join, salted_join
from touchpath.sources.scratch import materialize

# A run of anything but ASCII controls, space and punctuation. Java matches listed characters much faster than ranges.
TOKEN_PATTERN = (
    "[^"
    + "".join(f"\\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)


@dataclass(frozen=True)
class ContainmentRule:
    """Criteria for matching a document window to a benchmark passage. The defaults require 13 words verbatim.

    Passages are all spans of ``passage_words`` words in an item. A shorter item is a single passage, as
    is every item if that is None. A window must contain a ``threshold`` fraction of the passage's shingles,
    each within ``drift`` words of its expected position. A document shorter than the passage is one window.
    """

    passage_words: int | None = 13
    shingle_words: int = 5
    threshold: float = 1.0
    drift: int = 0

    def __post_init__(self):
        if not 0 < self.threshold <= 1 or self.shingle_words < 1 or self.drift < 0:
            raise ValueError(f"No window can be judged by {self}.")


def find_benchmark_matches(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return ``doc_id``, ``item_id``, ``start``, ``length`` and ``containment`` for each window containing a passage.

    Positions are zero-based word offsets, and ASCII letters match case-insensitively. ``items`` has
    ``item_id`` and ``text``; an item with a null id or no words matches nothing. Duplicate rows in either
    table have no effect, and identical items with different ids all match.
    """
    texts = select_texts(docs)
    item_passages = materialize(_extract_passages(items, rule))
    passages = materialize(item_passages.drop("item_id").dropDuplicates(["passage"]))
    passage_shingles = _hash_shingles(
        passages,
        rule.shingle_words,
        "passage",
        "width",
        "shingles",
        "needed",
        "repeats",
    )
    occurrences = materialize(_find_shingle_occurrences(texts, passage_shingles, rule))
    candidates = materialize(
        _find_candidate_windows(
            occurrences, _select_prefix_shingles(passage_shingles, occurrences), rule
        )
    )
    verified = materialize(_verify_candidates(candidates, texts, passages, rule))
    # Both sides can be skewed: a passage such as a standard instruction may occur in many items and many documents.
    matches = many_to_many_join(
        verified, item_passages.select("passage", "item_id").distinct(), ["passage"]
    )
    return matches.groupBy("doc_id", "item_id", "start", "length").agg(
        F.max("containment").alias("containment")
    )


def measure_contamination(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    words_per_hit: int = 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit``, sorted matching ``item_ids`` and ``contaminated`` per ``docs`` row.

    A word is a hit if it falls in any matching window. A document is contaminated if it has at least one
    hit per ``words_per_hit`` words; one without words never is. Rows with the same id share their hits,
    and rows with a null id are dropped. Null text has no words, long text is searched in full, and an
    empty benchmark flags no documents.
    """
    return _flag_contaminated(
        docs, _aggregate_hits(find_benchmark_matches(docs, items, rule)), words_per_hit
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    rule: ContainmentRule = ContainmentRule(),
    words_per_hit: int = 20,
) -> DataFrame:
    """Drop the rows that ``measure_contamination`` flags as contaminated, preserving all columns."""
    hits = materialize(_aggregate_hits(find_benchmark_matches(docs, items, rule)))
    return without(
        docs,
        _flag_contaminated(only(docs, hits), hits, words_per_hit).where("contaminated"),
    )


def _tokenize(text_col: str) -> Column:
    return words(ascii_lower(text_col), TOKEN_PATTERN)


def _extract_passages(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    """Return each item's passages, with the ``width`` and number of ``shingles``, and the number ``needed`` to match.

    ``repeats`` counts duplicate shingles, since one document position can match every copy of a shingle.
    """
    tokenized = items.where("item_id is not null").select(
        "item_id", _tokenize("text").alias("item")
    )
    length = least(size("item"), lit(rule.passage_words).cast("int"))
    spans = transform(
        sequence(lit(1), size("item") - length + 1),
        lambda start: F.slice("item", start, length),
    )
    shingles_expr = "transform(sequence(1, shingles), i -> slice(words, i, width))"
    return (
        tokenized.where("size(item) > 0")
        .select("item_id", explode(spans).alias("words"))
        .withColumn("passage", unhex(sha2(array_join("words", " "), 256)))
        .withColumn("width", least(size("words"), lit(rule.shingle_words)))
        .withColumn("shingles", size("words") - col("width") + 1)
        .withColumn(
            "needed", ceil(col("shingles") * rule.threshold * (1 - 1e-12)).cast("int")
        )
        .withColumn(
            "repeats", expr(f"shingles - size(array_distinct({shingles_expr}))")
        )
    )


def _hash_shingles(df: DataFrame, max_width: int, *keep_cols: str) -> DataFrame:
    """Return the position (``place``) and hash of each ``shingle`` of ``width`` words, without copying words per row."""
    num_shingles = greatest(size("words") - col("width") + 1, lit(0))
    shifted = [
        F.slice(
            "words", shift + 1, when(col("width") > shift, num_shingles).otherwise(0)
        )
        for shift in range(max_width)
    ]
    exploded = df.select(
        *keep_cols, posexplode(arrays_zip(*shifted)).alias("place", "shingle")
    )
    return exploded.withColumn("shingle", xxhash64("shingle"))


def _find_shingle_occurrences(
    texts: DataFrame, passage_shingles: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Find every occurrence of a benchmark shingle in the corpus. Only very short items add extra shingle widths."""
    widths = sorted(passage_shingles.agg(collect_set("width")).first()[0]) or [
        rule.shingle_words
    ]
    tokenized = texts.select("doc_id", _tokenize("text").alias("words"))
    with_widths = tokenized.select(
        "*", size("words").alias("n_words"), explode(lit(widths)).alias("width")
    )
    benchmark_shingles = broadcast_if_small(
        passage_shingles.select("shingle").distinct()
    )
    return _hash_shingles(with_widths, rule.shingle_words, "doc_id", "n_words").join(
        benchmark_shingles, "shingle", "semi"
    )


def _select_prefix_shingles(
    passage_shingles: DataFrame, occurrences: DataFrame
) -> DataFrame:
    """Select just enough of each passage's rarest shingles that every matching window must contain one."""
    with_counts = salted_join(
        passage_shingles, occurrences.groupBy("shingle").count(), ["shingle"], "left"
    )
    rarity_rank = row_number().over(
        Window.partitionBy("passage").orderBy(
            asc_nulls_first("count"), "shingle", "place"
        )
    )
    prefixes = with_counts.withColumn("rarity", rarity_rank).where(
        "rarity <= shingles - needed + 1 and count > 0"
    )
    return prefixes.selectExpr(
        "shingle",
        "passage",
        "width",
        "shingles",
        "needed",
        "repeats",
        "place as offset",
    )


def _find_candidate_windows(
    occurrences: DataFrame, prefixes: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Find the windows with a prefix shingle near its expected position, in documents with enough shingles."""
    prefix_matches = salted_join(occurrences, prefixes, ["shingle"]).where(
        "n_words - width + 1 >= needed - repeats"
    )
    prefix_matches = prefix_matches.withColumn(
        "length", expr("least(shingles + width - 1, n_words)")
    )
    min_start = expr(
        f"greatest(place - offset - {rule.drift}, place + width - length, 0)"
    )
    max_start = expr(f"least(place - offset + {rule.drift}, place, n_words - length)")
    starts = explode(sequence(min_start, max_start)).alias("start")
    return (
        prefix_matches.where(min_start <= max_start)
        .select("doc_id", "passage", "length", starts)
        .distinct()
    )


def _verify_candidates(
    candidates: DataFrame, texts: DataFrame, passages: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return the candidates whose actual words contain enough of their passage's shingles."""
    candidates_by_doc = candidates.groupBy("doc_id").agg(
        collect_list(struct("passage", "start", "length")).alias("asked")
    )
    tokenized = (
        only(texts, candidates_by_doc)
        .join(candidates_by_doc, "doc_id")
        .select("doc_id", "asked", _tokenize("text").alias("words"))
    )
    windows_expr = "transform(asked, c -> struct(c.passage, c.start, c.length, slice(words, c.start + 1, c.length)))"
    windows = tokenized.selectExpr(
        "doc_id", f"inline({windows_expr}) as (passage, start, length, seen)"
    )
    drift_range = (
        f"sequence(greatest(i - {rule.drift}, 1), least(i + {rule.drift}, shingles))"
    )
    is_matched = (
        f"exists({drift_range}, j -> slice(seen, j, width) = slice(words, i, width))"
    )
    match_count = expr(
        f"if(seen = words, shingles, size(filter(sequence(1, shingles), i -> {is_matched})))"
    )
    joined = salted_join(
        windows,
        passages,
        ["passage"],
        skewed_like=candidates,
        spread_by=["doc_id", "start"],
    )
    verified = joined.withColumn("held", match_count).where("held >= needed")
    return verified.selectExpr(
        "doc_id", "passage", "start", "length", "held / shingles as containment"
    )


def _aggregate_hits(matches: DataFrame) -> DataFrame:
    """Count the words in the union of each document's matching windows, and collect the matching item ids."""
    end = col("start") + col("length")
    preceding_rows = (
        Window.partitionBy("doc_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    new_words = greatest(
        end - greatest("start", F.max(end).over(preceding_rows)), lit(0)
    )
    by_doc = matches.withColumn("new_words", new_words).groupBy("doc_id")
    return by_doc.agg(
        F.sum("new_words").alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )


def _flag_contaminated(
    docs: DataFrame, hits: DataFrame, words_per_hit: int
) -> DataFrame:
    word_counts = select_texts(docs).select(
        "doc_id", word_count("text", TOKEN_PATTERN).alias("n_words")
    )
    report = word_counts.join(hits, "doc_id", "left").selectExpr(
        "doc_id",
        "n_words",
        "coalesce(n_hit, 0) as n_hit",
        "coalesce(item_ids, array()) as item_ids",
    )
    return report.withColumn(
        "contaminated", expr(f"n_hit > 0 and {words_per_hit} * n_hit >= n_words")
    )
