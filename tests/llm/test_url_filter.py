"""Tests for point-in-time URL filtering, checked against a per-capture reference implementation."""

from __future__ import annotations

from datetime import timedelta
from random import Random

import pytest

from tests.comparison import rows
from tests.llm.corpus import with_conflicting_columns
from touchpath.functions.times import DAY, EPOCH
from touchpath.llm.url_filter import ACTIONS, apply_url_rules, validity_intervals
from touchpath.sources.tables import create_literal_df


def tables(spark, captures: list[tuple], entries: list[tuple]):
    entry_schema = "list_name string, pattern string, action string, listed_at timestamp, expires_at timestamp"
    captures_df = create_literal_df(
        spark, captures, "page_id long, url string, fetched_at timestamp"
    )
    return with_conflicting_columns(captures_df), with_conflicting_columns(
        create_literal_df(spark, entries, entry_schema)
    )


def day(offset: int | None):
    return None if offset is None else EPOCH + offset * DAY


def test_applies_most_specific_rule_active_at_fetch_time(cluster_spark):
    rng = Random(0)
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "hot.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    entries = [
        (
            rng.choice([None, "ads"]),
            rng.choice(hosts) + rng.choice(paths),
            rng.choice(ACTIONS),
            start,
            end,
        )
        for start in rng.choices(range(-20, 20), k=300)
        for end in [rng.choice([None, start + rng.randrange(-1, 9)])]
    ]
    choices = [*hosts, *["hot.test"] * 3], paths, [None, *range(-22, 22)]
    captures = [(page_id, *map(rng.choice, choices)) for page_id in range(1500)]

    def get_expected_match(host: str, path: str, fetch_day: int) -> tuple:
        latest = {}
        for name, pattern, action, start, end in entries:
            entry = start, ACTIONS.index(action), 999 if end is None else end, action
            if start <= fetch_day:
                latest[name, pattern] = max(entry, latest.get((name, pattern), entry))
        rules = [
            (
                len(domain),
                len(prefix),
                action,
                name or "",
                (action == "block", name, pattern, day(start)),
            )
            for (name, pattern), (start, _, end, action) in latest.items()
            for domain, _, prefix in [f"{pattern}/".partition("/")]
            if action != "remove"
            and fetch_day < end
            and f".{host}".endswith(f".{domain}")
            if f"{path}/".startswith(f"/{prefix}")
        ]
        return max(rules)[-1] if rules else (False, None, None, None)

    capture_rows = [
        (page_id, f"https://{host}{path}?a=/b", day(fetch_day))
        for page_id, host, path, fetch_day in captures
    ]
    entry_rows = [(*entry[:3], day(entry[3]), day(entry[4])) for entry in entries]
    result_df = apply_url_rules(
        *tables(cluster_spark, capture_rows, entry_rows * 2), period=timedelta(days=6)
    )
    expected = [
        (
            page_id,
            *get_expected_match(host, path, 500 if fetch_day is None else fetch_day),
        )
        for page_id, host, path, fetch_day in captures
    ]
    assert (
        rows(
            result_df.select("page_id", "blocked", "list_name", "pattern", "valid_from")
        )
        == expected
    )


def test_normalizes_urls_before_matching_and_handles_malformed_rows(spark):
    blocked = [
        "HTTP://user:pw@WWW.Bad.test.:8080/ad%73//x",
        "bad.test/ads#top",
        "//bad.test/ads/" + "long/" * 20_000,
    ]
    allowed = [
        None,
        "",
        "http://",
        "http://bad.test@good.test/ads",
        "http://good.test/?u=bad.test/ads",
        "bad.test/Ads%",
    ]
    captures = [(page_id, url, day(1)) for page_id, url in enumerate(blocked + allowed)]
    invalid_entries = [
        ("l", None, "block", day(0), None),
        ("l", "good.test", None, day(0), None),
        ("l", "test", "block", None, None),
    ]
    rule = "l", "Bad.test/ads/", "block", day(0), None
    captures_df, entries_df = tables(
        spark,
        [*captures, captures[0], (None, blocked[0], day(1))],
        [rule, *invalid_entries],
    )
    assert rows(validity_intervals(entries_df)) == [
        ("l", "bad.test/ads", "block", day(0), None)
    ]
    expected = [
        (page_id, url in blocked) for page_id, url, _ in [captures[0], *captures]
    ]
    assert (
        rows(apply_url_rules(captures_df, entries_df).select("page_id", "blocked"))
        == expected
    )


@pytest.mark.parametrize("captures, entries", [(0, 1), (1, 0)])
def test_empty_tables_block_nothing(spark, captures, entries):
    input_dfs = tables(
        spark,
        [(1, "a.test", day(1))] * captures,
        [("l", "a.test", "block", day(0), None)] * entries,
    )
    assert rows(apply_url_rules(*input_dfs).select("blocked")) == [(False,)] * captures
