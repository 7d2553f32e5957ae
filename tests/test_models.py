"""Test model business rules on small inputs with hand-computed results."""

from __future__ import annotations

import json
from datetime import date
from hashlib import md5

import pytest
from pyspark.errors import PySparkException

from tests import made_up
from tests.comparison import assert_tables_equal, rows
from tests.made_up import MINUTE, at, entry, event, start, submit
from touchpath.models import activity, attribution, identity, marts
from touchpath.models.journeys import Journeys
from touchpath.models.staging import stage_events


@pytest.fixture
def staged(spark):
    return lambda *events, **options: stage_events(
        made_up.table(spark, "web_events", list(events)), **options
    )


@pytest.fixture
def journeys(staged):
    return lambda *events: Journeys.from_events(staged(*events))


def weights(credit) -> dict[str, float]:
    return dict(rows(credit.select("session_uid", "credit_weight")))


def test_hot_cookie_isolation_preserves_activities_despite_session_uid_collisions(
    splitting_spark,
):
    skewed = [
        start(cookie, minute, minute)
        for cookie in ("robot", None)
        for minute in range(80)
    ]
    colliding = [
        start("robot", 5, -1),
        start("robot-", 6, 1),
        start("robot", 8, -2),
        start("robot-", 7, 2),
    ]
    events = stage_events(
        made_up.table(
            splitting_spark, "web_events", [*skewed, *colliding, submit("v", 1, None)]
        )
    )
    expected = activity.activity_stream(events).toArrow()
    for input_df, num_hot_keys in (
        (events, 2),
        (events.where("user_pseudo_id is not null"), 1),
        (events.limit(0), 0),
    ):
        hot_keys = activity.hot_cookies(input_df)
        assert len(hot_keys.parts) == num_hot_keys
        assert_tables_equal(
            activity.build_cookie_stream(
                events, activity.CORE_ACTIVITY_SPECS, hot_keys
            ),
            expected,
        )


def test_traffic_fields_fall_back_through_tiers_independently(staged):
    tiers = {
        "traffic_source": {
            "source": "first visit",
            "medium": "first visit",
            "name": "first visit",
        },
        "session_traffic_source_last_click": {
            "source": "",
            "medium": "(not set)",
            "campaign": "(not set)",
        },
        "collected_traffic_source": {
            "manual_source": "collected",
            "manual_medium": "(not set)",
        },
    }
    events = staged(
        start("v", 0, source="param", medium="param", campaign="param", **tiers)
    )
    assert rows(events.select("source", "medium", "campaign", "gclid")) == [
        ("", "(not set)", "param", None)
    ]


def test_duplicate_param_key_uses_first_value_even_if_null(staged):
    params = [
        None,
        entry("source", None),
        entry("source", "second"),
        entry("medium", "one"),
        entry("medium", "two"),
    ]
    assert rows(
        staged(start("v", 0, event_params=params)).select("source", "medium")
    ) == [(None, "one")]


def test_session_uid_requires_cookie_but_not_session_id(staged):
    events = staged(
        start("v", 0, 7),
        start("v", 0, None),
        start("", 0, None, ga_session_id="7"),
        start(None, 0, 7),
    )
    assert rows(events.select("session_uid")) == [
        (None,),
        ("-no-session",),
        ("v-7",),
        ("v-no-session",),
    ]


def test_event_date_parses_only_valid_yyyymmdd(staged):
    invalid = [
        "20230229",
        "2024011",
        "202401011",
        "20240101\n",
        " 2024011",
        "+0240101",
        "00000101",
        "２０２４０１０１",
        "",
    ]
    events = staged(
        *(start("v", 0, event_date=text) for text in ["20240229", "00010101", *invalid])
    )
    assert rows(events.select("event_date")) == [
        *[(None,)] * len(invalid),
        (date(1, 1, 1),),
        (date(2024, 2, 29),),
    ]


@pytest.mark.parametrize(
    "fault", [{"event_date": "2024x"}, {"event_params": [entry("gclid", "a")] * 2}]
)
def test_strict_staging_raises_on_malformed_events_unless_filtered_out(staged, fault):
    assert (
        staged(start("v", 0), event("page_view", "v", 0, **fault), strict=True).count()
        == 1
    )
    with pytest.raises(PySparkException, match="Faulty event"):
        staged(start("v", 0, **fault), strict=True).collect()


def test_activity_stream_populates_all_ten_columns(staged):
    text = 'a "quoted"\nline \\ é 😀'
    events = staged(
        start("v", 0, source=text, page_location="/"), start("v", 5), start("v", 9, 2)
    )
    features = {"session_uid": "v-1", "source": text} | dict.fromkeys(
        ["medium", "campaign", "gclid", "page_referrer"]
    )
    feature_json = json.dumps(features, ensure_ascii=False, separators=(",", ":"))
    activity_id = md5(b"v-1-1704067200000000").hexdigest()
    stream = activity.activity_stream(events).where("activity_occurrence = 1")
    assert rows(stream) == [
        (
            activity_id,
            at(0),
            "v",
            "session_started",
            "v",
            None,
            "/",
            feature_json,
            1,
            at(9),
        )
    ]
    assert rows(
        activity.with_features(stream, "source", "medium").select("source", "medium")
    ) == [(text, None)]


def test_deduplicates_null_cookie_sessions_and_double_fired_conversions(staged):
    duplicates = [
        submit("v", 3, form_id=None),
        submit("v", 3, form_id="b"),
        submit("v", 3, form_id="a"),
    ]
    stream = activity.activity_stream(
        staged(start(None, 2, 1), start(None, 1, 2), *duplicates)
    )
    actual = activity.with_features(stream, "form_id").select(
        "customer", "ts", "form_id"
    )
    assert rows(actual) == [(None, at(1), None), ("v", at(3), "a")]


def test_custom_activity_needs_only_a_spec_and_can_be_the_conversion(staged):
    download_spec = activity.ActivitySpec(
        "downloaded", "file_download", details=("country",)
    )
    events = staged(
        start("v", 0),
        submit("v", 1),
        event("file_download", "v", 2, geo={"country": "Peru"}),
    )
    stream = activity.activity_stream(
        events, [*activity.CORE_ACTIVITY_SPECS, download_spec]
    )
    assert_tables_equal(
        stream.where("activity != 'downloaded'"), activity.activity_stream(events)
    )
    assert (
        json.loads(stream.where("activity = 'downloaded'").first().feature_json)[
            "country"
        ]
        == "Peru"
    )
    credit = attribution.last_touch(
        Journeys.from_stream(stream, conversion="downloaded")
    )
    assert rows(credit.select("session_uid", "conversion_at")) == [("v-1", at(2))]


def test_stream_union_validates_schema(staged):
    stream = activity.activity_stream(staged(start("v", 0)))
    assert activity.unite(stream, stream.select(*reversed(stream.columns))).count() == 2
    for invalid_df in (
        stream.drop("link"),
        stream.selectExpr("*", "1 as more"),
        stream.withColumn("ts", stream.link),
    ):
        with pytest.raises(ValueError, match="Not an activity stream"):
            activity.unite(stream, invalid_df)


@pytest.mark.parametrize(
    "shares", [[1], [0.5, 0.5], [0.4, 0.2, 0.4], [0.4, 0.2 / 3, 0.2 / 3, 0.2 / 3, 0.4]]
)
def test_credit_sums_to_one_with_tied_timestamps(journeys, shares):
    sessions = [f"v-{session_id}" for session_id in range(len(shares))]
    tied_journeys = journeys(
        *(start("v", 0, session_id) for session_id in range(len(shares))),
        submit("v", 1),
    )
    assert weights(attribution.position_based(tied_journeys)) == pytest.approx(
        dict(zip(sessions, shares))
    )
    assert weights(attribution.linear(tied_journeys)) == pytest.approx(
        dict.fromkeys(sessions, 1 / len(shares))
    )
    assert weights(attribution.first_touch(tied_journeys)) == {sessions[0]: 1}
    assert weights(attribution.last_touch(tied_journeys)) == {sessions[-1]: 1}


def test_lookback_window_boundary_is_inclusive(journeys):
    visits = journeys(
        start("v", 0, 1),
        start("v", 1, 2),
        start("v", 5, 3),
        submit("v", 11),
        submit("v", 99),
    )
    assert weights(attribution.linear_with_lookback(visits, 10 * MINUTE)) == {
        "v-2": 0.5,
        "v-3": 0.5,
    }


def test_time_decay_does_not_underflow_after_thousands_of_half_lives(journeys):
    old_journeys = journeys(start("v", 0, 1), start("v", 1, 2), submit("v", 50_000))
    assert weights(attribution.time_decay(old_journeys, MINUTE)) == pytest.approx(
        {"v-1": 1 / 3, "v-2": 2 / 3}
    )


def test_last_non_direct_credits_direct_visits_only_as_fallback(journeys):
    direct = [
        start(cookie, n, n, source=source)
        for cookie in "vw"
        for n, source in ((1, "(direct)"), (2, None))
    ]
    visits = journeys(
        start("v", 0, 0, source=""), *direct, submit("v", 3), submit("w", 3)
    )
    assert weights(attribution.last_non_direct(visits)) == {"v-0": 1, "w-2": 1}


def test_user_mart_selects_source_and_medium_independently(staged):
    visits = [
        start("v", 0, 1, source="search"),
        start("v", 1, 2, medium="email"),
        submit("v", 2),
    ]
    events = staged(
        *visits, event("file_download", "reader", 3), start(None, 4, source="search")
    )
    assert rows(
        marts.user_mart(identity.visitor_spine(events), Journeys.from_events(events))
    ) == [
        (None, at(4), at(4), 0, 0, *[None] * 8),
        ("reader", at(3), at(3), 0, 0, *[None] * 8),
        (
            "v",
            at(0),
            at(2),
            2,
            1,
            "search",
            "email",
            "search",
            "email",
            "search",
            None,
            None,
            "email",
        ),
    ]


def test_channel_mart_separates_null_from_direct_unless_filled(staged):
    visits = [start("v", 0, 1), start("v", 1, 2, source="(direct)", medium="(none)")]
    activities = activity.distinct_activities(
        staged(*visits, submit("v", 2, source="only converts"))
    )

    def build_mart(activities_df):
        channels = marts.channel_mart(
            marts.channel_totals(Journeys.from_activities(activities_df))
        )
        return rows(
            channels.select(
                "source",
                "total_sessions",
                "linear_conversions",
                "linear_unique_converters",
            )
        )

    assert build_mart(activities) == [(None, 1, 0.5, 1), ("(direct)", 1, 0.5, 1)]
    assert build_mart(marts.fill_missing_as_direct(activities)) == [
        ("(direct)", 2, 1.0, 1)
    ]
