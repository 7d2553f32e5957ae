"""Finding leaked credentials, in built-in functions only.

Loose patterns find everything that might be a secret. Most of that is checksums, ids and
placeholders, so a random forest, trained on findings that someone has labelled, weeds it out. It
looks at a candidate's length, its transitions between kinds of character, how much of it is
dictionary words, the document's path, and the words around it.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_distinct,
    array_max,
    array_min,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    desc,
    explode,
    greatest,
    length,
    lit,
    lower,
    map_from_arrays,
    regexp_count,
    regexp_replace,
    reverse,
    split,
    transform,
    try_element_at,
    xxhash64,
)

from touchpath.llm.forest import Forest
from touchpath.llm.steps import bounded_sample
from touchpath.llm.text import select_texts, words
from touchpath.sources.scratch import materialize

_TOKEN_CHAR = "[A-Za-z0-9+/_-]"

# What may be a secret, tried in this order wherever a token starts.
CANDIDATE_PATTERNS = (
    # A private key in PEM.
    r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    # A JSON web token.
    r"eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]*+",
    # The password in a URL.
    r"(?<=:)(?<=://[\w.-]{1,64}:)[^\s@/]{4,}+(?=@)",
    # Whatever is assigned to a name like that of a credential.
    r"""(?<=[=:] {0,2}["']?)(?<=(?i:password|passwd|pwd|secret|token|key)["']? {0,2}[=:] {0,2}["']?)[^\s"']{6,}+""",
    # A long token with a digit or an inner capital.
    rf"(?={_TOKEN_CHAR}{{16}})(?={_TOKEN_CHAR}*?(?:[0-9]|[a-z][A-Z])){_TOKEN_CHAR}++={{0,2}}",
)
CANDIDATE_REGEX = f"(?<!{_TOKEN_CHAR})(?:{'|'.join(CANDIDATE_PATTERNS)})"

# Words that names and placeholders are made of, and random keys are not.
DICTIONARY = (
    "abstract access account admin api application array auth base buffer build cache change class client code config "
    "connection context controller create data default demo dummy element error event example exception factory fake "
    "field file format function get goes handler here index input insert item key list listener load manager message "
    "model name none null number object output page parse password path placeholder provider public query read "
    "redacted replace request response result sample secret server service session set some stream string system "
    "table test this todo token type update user util value version view window with write your"
).split()

CHARACTER_CLASSES = {"lower": "a-z", "upper": "A-Z", "digit": "0-9"}

# A finding keeps this many characters on either side, and the nearest few words of those are its neighbours.
CONTEXT_CHARS = 80
CONTEXT_WORDS = 3

EVIDENCE_COLUMNS = ("value", "before", "after", "path")


@dataclass(frozen=True)
class ScannerTrainingConfig:
    """At most ``max_findings`` labelled findings, chosen by a seeded hash, pick the ``cues`` and grow the forest."""

    max_findings: int = 20_000
    cues: int = 48
    trees: int = 24
    depth: int = 8
    dictionary: Sequence[str] = tuple(DICTIONARY)
    seed: int = 0


def find_secret_candidates(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Everything that might be a secret: ``doc_id``, ``start``, ``value``, ``before``, ``after`` and ``path``.

    ``path`` names the column that says where a document lies, if one does. ``start`` counts characters
    from 0, and the text ``before`` and ``after`` ends at the next candidate. A null or empty text has
    none, and neither has a row without an id. A repeated row's are listed once.
    """
    paths = col(path) if path else lit(None).cast("string")
    texts = select_texts(docs, paths.alias("path")).where(
        col("text").rlike(CANDIDATE_REGEX)
    )
    cut = texts.select(
        "*",
        words("text", CANDIDATE_REGEX).alias("values"),
        split("text", CANDIDATE_REGEX).alias("gaps"),
    )
    around = f"right(gaps[i], {CONTEXT_CHARS}) as before, left(gaps[i + 1], {CONTEXT_CHARS}) as after"
    found = cut.withColumn("version", xxhash64("text", "path")).selectExpr(
        "doc_id",
        "version",
        "path",
        f"inline(transform(values, (v, i) -> struct(i as number, v as value, length(gaps[i]) as gap, {around})))",
    )
    end = F.sum(col("gap") + length("value")).over(
        Window.partitionBy("doc_id", "version").orderBy("number")
    )
    return found.distinct().select(
        "doc_id", (end - length("value")).alias("start"), *EVIDENCE_COLUMNS
    )


@dataclass(frozen=True)
class SecretScanner:
    """A forest, with the ``dictionary`` and the ``cues`` that it was fitted on.

    A cue is a word of a path or a neighbourhood, with how far it leans towards secrets or away from them.
    """

    forest: Forest
    cues: Mapping[str, float]
    dictionary: Sequence[str]

    @classmethod
    def fit(
        cls,
        findings: DataFrame,
        training: ScannerTrainingConfig = ScannerTrainingConfig(),
    ) -> SecretScanner:
        """Learn from rows of ``candidates`` that have been given a boolean ``is_secret``.

        Findings without a label or a value are ignored, and repeated ones count once. With no
        findings at all, nothing is weeded out.
        """
        labelled = findings.select(*EVIDENCE_COLUMNS, "is_secret").dropna(
            subset=["value", "is_secret"]
        )
        sample = materialize(
            bounded_sample(
                materialize(labelled.distinct()), training.max_findings, training.seed
            )
        )
        base_rate = sample.agg(avg(col("is_secret").cast("int"))).first()[0]
        if base_rate in (None, 0, 1):
            return cls(
                Forest(("0D" if base_rate == 0 else "1D",)), {}, training.dictionary
            )
        cues = _select_context_tokens(sample, base_rate, training.cues)
        examples = materialize(_with_features(sample, cues, training.dictionary))
        features = examples.columns[len(sample.columns) :]
        forest = Forest.fit(
            examples,
            features,
            "is_secret",
            training.trees,
            training.depth,
            training.seed,
        )
        return cls(forest, cues, training.dictionary)

    def judge(self, found: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Rows of ``candidates``, each with the forest's ``probability`` and whether that makes it ``is_secret``."""
        columns = ["doc_id", "start", *EVIDENCE_COLUMNS]
        described = _with_features(found.select(*columns), self.cues, self.dictionary)
        judged = described.select(
            *columns, self.forest.probability().alias("probability")
        )
        return judged.withColumn("is_secret", col("probability") >= threshold)

    def scan(
        self, docs: DataFrame, path: str | None = None, threshold: float = 0.5
    ) -> DataFrame:
        """All candidates of the documents, judged. A null path is a path without words."""
        return self.judge(find_secret_candidates(docs, path), threshold)


def _context_tokens() -> Column:
    """The words of a finding's path and its nearest neighbours, each marked with where it stands."""

    def lower_words(column: str) -> Column:
        return words(lower(coalesce(column, lit(""))), r"\p{L}+")

    places = {
        "path": lower_words("path"),
        "before": F.slice(reverse(lower_words("before")), 1, CONTEXT_WORDS),
        "after": F.slice(lower_words("after"), 1, CONTEXT_WORDS),
    }
    marked = [
        transform(found, lambda word: concat_ws(":", lit(name), word))
        for name, found in places.items()
    ]
    return array_distinct(concat(*marked))


def _select_context_tokens(
    sample: DataFrame, base_rate: float, count: int
) -> dict[str, float]:
    """The cues whose share of secrets is furthest from the base rate by chi-square, and by how much it is above."""
    seen = sample.select(explode(_context_tokens()).alias("cue"), "is_secret").groupBy(
        "cue"
    )
    lean = count_if("is_secret") / F.count("*") - base_rate
    ranked = seen.agg(
        lean.alias("lean"), (lean**2 * F.count("*")).alias("surprise")
    ).orderBy(desc("surprise"), "cue")
    return {row.cue: row.lean for row in ranked.take(count)}


def _with_features(
    found: DataFrame, cues: Mapping[str, float], dictionary: Sequence[str]
) -> DataFrame:
    """The findings, with one more column for each feature."""

    def share(pattern: str) -> Column:
        return regexp_count("value", lit(pattern)) / greatest(length("value"), lit(1))

    leans = map_from_arrays(
        lit(list(cues)).cast("array<string>"),
        lit(list(cues.values())).cast("array<double>"),
    )
    leans_present = array_append(
        transform("cues", lambda cue: try_element_at(leans, cue)), 0.0
    )
    any_word = "|".join(
        re.escape(word.lower()) for word in sorted(dictionary, key=len, reverse=True)
    )
    uncovered = length(regexp_replace(lower("value"), any_word, ""))
    features = {
        "value_length": length("value"),
        **{
            f"{kind}_share": share(f"[{members}]")
            for kind, members in CHARACTER_CLASSES.items()
        },
        **{
            f"leaving_{kind}": share(f"[{members}](?=[^{members}])")
            for kind, members in CHARACTER_CLASSES.items()
        },
        "repeating": share(r"(.)(?=\1)"),
        "dictionary_coverage": 1 - uncovered / greatest(length("value"), lit(1)),
        # With these, one split asks for any of many cues, which would otherwise take a level of the tree each.
        "most_alarming_cue": array_max(leans_present),
        "most_reassuring_cue": array_min(leans_present),
        **{
            f"cue_{number}": array_contains("cues", cue).cast("int")
            for number, cue in enumerate(cues)
        },
    }
    return (
        found.withColumn("cues", _context_tokens()).withColumns(features).drop("cues")
    )
