"""Exact deduplication with a three-stage aggregation, using only built-in functions.

1. Each task combines identical texts map-side, so it shuffles each text only once.
2. The partial results are aggregated by digest. The most frequent digests are salted to spread the load.
3. The per-salt results are merged, which takes only a few rows per salted digest.

Every stage also groups by the full content, so a digest only determines where texts are compared.
The corpus is shuffled once, and no task receives a large group of duplicates.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    when,
)

from touchpath.llm.steps import deduplicate_by_id, only, materialize_and_release_shuffle
from touchpath.llm.text import WHITESPACE_PATTERN, select_texts
from touchpath.operators.skew import salted_join
from touchpath.sources.scratch import materialize

# A digest is salted if it covers more than 1 / MAX_SALTED_DIGESTS of the rows, so at most this many are broadcast.
MAX_SALTED_DIGESTS = 10_000

TextFunction = Callable[[Column], Column]


def without_blanks(text: Column) -> Column:
    """Remove ASCII whitespace, so that texts differing only in layout compare equal."""
    return regexp_replace(text, f"{WHITESPACE_PATTERN}+", "")


def sha256(content: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 text as lowercase hex."""
    return sha2(content, 256)


def find_exact_duplicates(
    docs: DataFrame,
    normalise: TextFunction = without_blanks,
    digest: TextFunction = sha256,
    num_salts: int = 64,
) -> DataFrame:
    """Group the documents whose normalised texts are identical, and select one survivor per group.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest``. The row with the most code
    points before normalisation is kept, with ties broken by smallest id. Null and empty texts form
    one group. Each duplicate input row counts towards ``group_size`` and gets the same result.
    Long texts are compared in full, rows with a null id are dropped, and other columns are ignored.
    """
    text = col("text")
    contents = select_texts(docs).select(
        "doc_id", length(text).alias("chars"), normalise(text).alias("content")
    )
    contents = contents.withColumn("digest", digest(col("content")))
    doc_digests = materialize(contents.select("doc_id", "digest"))
    groups = _aggregate_duplicate_groups(contents, doc_digests, num_salts)
    doc_groups = _join_duplicate_groups(doc_digests, groups, contents)
    return doc_groups.selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id = keep_id as kept", "digest"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: TextFunction = without_blanks
) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` keeps, with all their columns, deduplicated by id."""
    return deduplicate_by_id(
        only(docs, find_exact_duplicates(docs, normalise).where("kept"))
    )


def _aggregate_duplicate_groups(
    contents: DataFrame, doc_digests: DataFrame, num_salts: int
) -> DataFrame:
    """Return ``digest``, ``keep_id`` and ``group_size`` for each distinct content."""
    hot_digests = (
        doc_digests.groupBy("digest")
        .count()
        .where(col("count") > max(doc_digests.count() / MAX_SALTED_DIGESTS, 1))
    )
    candidates = contents.join(broadcast(hot_digests), "digest", "left").select(
        "digest",
        # Salt by partition id, so the map-side partial aggregation below acts as stage 1.
        when(col("count").isNotNull(), spark_partition_id() % num_salts).alias("salt"),
        "content",
        struct((-col("chars")).alias("shortness"), "doc_id").alias("winner"),
        lit(1).alias("group_size"),
    )
    per_salt = _select_survivors(candidates, "digest", "salt", "content")
    per_salt = materialize_and_release_shuffle(
        per_salt.withColumn("content", when(col("salt").isNotNull(), col("content")))
    )
    hot_groups = _select_survivors(
        per_salt.where("salt is not null"), "digest", "content"
    )
    groups = per_salt.where("salt is null").drop("salt").unionByName(hot_groups)
    return materialize(
        groups.selectExpr("digest", "winner.doc_id as keep_id", "group_size")
    )


def _select_survivors(candidates: DataFrame, *keys: str) -> DataFrame:
    return candidates.groupBy(*keys).agg(
        F.min("winner").alias("winner"), F.sum("group_size").alias("group_size")
    )


def _join_duplicate_groups(
    doc_digests: DataFrame, groups: DataFrame, contents: DataFrame
) -> DataFrame:
    """Join each row to its duplicate group by digest, falling back to the full content on hash collisions."""
    colliding_digests = materialize(
        groups.groupBy("digest").count().where("count > 1").select("digest")
    )
    if colliding_digests.isEmpty():
        return salted_join(doc_digests, groups, ["digest"])
    matched_by_digest = salted_join(
        doc_digests, groups.join(colliding_digests, "digest", "anti"), ["digest"]
    )
    colliding_docs = materialize(
        contents.join(colliding_digests, "digest", "semi").select("doc_id", "content")
    )
    groups_with_content = groups.join(
        colliding_docs.toDF("keep_id", "content").distinct(), "keep_id"
    )
    return matched_by_digest.unionByName(
        salted_join(colliding_docs, groups_with_content, ["content"]).drop("content")
    )
