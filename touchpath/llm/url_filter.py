"""Judging each capture of a page by the block and allow lists as they stood when it was fetched.

Lists change: a domain is blocked, changes hands and is cleared. So a list is given as its dated
entries, which become validity intervals, and captures meet them in an as-of join. It uses built-in
functions only and broadcasts nothing, as both sides may be large.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    sequence,
    split,
    struct,
    try_url_decode,
    when,
)

from touchpath.operators.skew import salted_join
from touchpath.operators.timeline import Timeline, next_value
from touchpath.sources.scratch import materialize

# An optional scheme and user, then the host (1), an optional port, and the path (2).
URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*)(?::\d*)?([^?#\s]*)"

# Of entries for one pattern of one list at one instant, the latest in this order holds.
ACTIONS = ("remove", "allow", "block")

# Microseconds that lie after every timestamp.
OPEN_ENDED_PERIOD = 2**63 - 1


def validity_intervals(entries: DataFrame) -> DataFrame:
    """When each rule held: ``list_name``, ``pattern``, ``action``, ``valid_from`` and ``valid_to``, null if open.

    ``entries`` has ``list_name``, ``pattern``, ``action``, ``listed_at`` and ``expires_at``. A pattern
    is a domain, which covers its subdomains, and optionally whole leading path segments. An entry
    holds from ``listed_at`` up to, but not at, its expiry or the next entry for the same pattern in
    its list. ``remove`` only ends the entry before it. Entries without a host, a time or a known
    action are ignored, repeated ones count once, and a null ``list_name`` is a list like any other.
    """
    parsed = entries.select(
        "list_name",
        _build_pattern(_host_labels("pattern"), _path_segments("pattern")).alias(
            "pattern"
        ),
        "listed_at",
        struct(
            array_position(lit(list(ACTIONS)), col("action")).alias("strength"),
            col("expires_at").isNull().alias("is_open"),
            "expires_at",
            "action",
        ).alias("entry"),
    )
    usable = parsed.where(
        "pattern rlike '^[^/]' and listed_at is not null and entry.strength > 0"
    )
    changes = usable.groupBy("list_name", "pattern", "listed_at").agg(
        F.max("entry").alias("entry")
    )
    history = Timeline.of(changes, ["list_name", "pattern"], ["listed_at"]).running(
        next_at=next_value("listed_at")
    )
    validity = "listed_at as valid_from", "least(next_at, entry.expires_at) as valid_to"
    intervals = history.rows.selectExpr(
        "list_name", "pattern", "entry.action", *validity
    )
    return intervals.where(
        "action != 'remove' and (valid_to is null or valid_from < valid_to)"
    )


def apply_url_rules(
    captures: DataFrame, entries: DataFrame, period: timedelta = timedelta(days=7)
) -> DataFrame:
    """Per row of ``page_id``, ``url`` and ``fetched_at``: whether it is ``blocked``, and the rule that decided.

    Of the rules in force at the fetch, the one with the longest domain decides, then the longest
    path, then block before allow, then the last list by name. A capture that no rule covers, as one
    without a host, is not blocked. One without a time is judged by the rules that are still open.
    Repeated rows each get the same verdict. ``period`` only says how the join is cut up.
    """
    rules = materialize(validity_intervals(entries))
    fetches = captures.where("page_id is not null").select(
        "page_id", "url", "fetched_at"
    )
    fetches = materialize(fetches.withColumn("capture", monotonically_increasing_id()))
    probes = materialize(_candidate_patterns(fetches, rules, period))
    met = salted_join(
        probes,
        _explode_rules_by_period(rules, probes, period),
        ["pattern", "period"],
        spread_by=["capture"],
    )
    in_force = met.where(
        "fetched_at is null or valid_from <= fetched_at and (fetched_at < valid_to) is not false"
    )
    rule = struct(
        "labels", "segments", "action", "list_name", "pattern", "valid_from", "valid_to"
    )
    verdicts = in_force.groupBy("capture").agg(F.max(rule).alias("rule"))
    return fetches.join(verdicts, "capture", "left").selectExpr(
        "page_id",
        "url",
        "fetched_at",
        "rule.action <=> 'block' as blocked",
        *(
            f"rule.{name}"
            for name in ("list_name", "pattern", "valid_from", "valid_to")
        ),
    )


def _host_labels(url: str) -> Column:
    return array_remove(split(lower(regexp_extract(url, URL_PATTERN, 1)), r"\."), "")


def _path_segments(url: str) -> Column:
    path = regexp_extract(url, URL_PATTERN, 2)
    decoded = try_url_decode(replace(path, lit("+"), lit("%2B")))
    return array_remove(split(coalesce(decoded, path), "/"), "")


def _build_pattern(labels: Column, segments: Column) -> Column:
    return concat_ws("/", array_join(labels, "."), segments)


def _period_index(instant: str, period: timedelta) -> Column:
    return expr(
        f"coalesce(unix_micros({instant}) div {period // timedelta(microseconds=1)}, {OPEN_ENDED_PERIOD})"
    )


def _candidate_patterns(
    fetches: DataFrame, rules: DataFrame, period: timedelta
) -> DataFrame:
    """For each capture the patterns that would cover it, up to the most labels and segments that any rule has."""
    most_labels, most_segments = rules.selectExpr(
        "coalesce(max(size(split(substring_index(pattern, '/', 1), '[.]'))), 1)",
        "coalesce(max(size(split(pattern, '/')) - 1), 0)",
    ).first()
    parsed = fetches.select(
        "capture",
        "fetched_at",
        _host_labels("url").alias("host"),
        _path_segments("url").alias("path"),
    )
    covering = _build_pattern(
        expr("slice(host, -labels, labels)"), expr("slice(path, 1, segments)")
    )
    return (
        parsed.where("size(host) > 0")
        .withColumn(
            "labels", expr(f"explode(sequence(1, least(size(host), {most_labels})))")
        )
        .withColumn(
            "segments",
            expr(f"explode(sequence(0, least(size(path), {most_segments})))"),
        )
        .withColumns(
            {"pattern": covering, "period": _period_index("fetched_at", period)}
        )
        .drop("host", "path")
    )


def _explode_rules_by_period(
    rules: DataFrame, probes: DataFrame, period: timedelta
) -> DataFrame:
    """Each rule once for every period that it touches while its pattern is being fetched, and open ones for ever.

    So a capture meets only the rules of its own period, however long its pattern's history is.
    """
    timed = when(col("period") < OPEN_ENDED_PERIOD, col("period"))
    fetched = probes.groupBy("pattern").agg(
        coalesce(F.min(timed), lit(1)).alias("first"),
        coalesce(F.max(timed), lit(0)).alias("last"),
    )
    first = greatest(_period_index("valid_from", period), "first")
    last = least(_period_index("valid_to", period), "last")
    touched = when(first <= last, sequence(first, last)).otherwise(array())
    periods = when(
        col("valid_to").isNull(), array_append(touched, OPEN_ENDED_PERIOD)
    ).otherwise(touched)
    return salted_join(rules, fetched, ["pattern"]).select(
        *rules.columns, explode(periods).alias("period")
    )
