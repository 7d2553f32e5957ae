"""Test regressions, segmentation and probabilistic identity matching against exact fits and held-out data."""

from __future__ import annotations

from collections import Counter
from math import log

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import Pipeline
from pyspark.sql.functions import expr, least, lit

from tests import made_up
from tests.comparison import (
    assert_tables_equal,
    rows,
    query_pandas,
    query_rows,
    query_arrow_table,
)
from touchpath.learning import jobs, matching, propensity, segments
from touchpath.models.inputs import read_raw_events, staged_events, stitched_identities
from touchpath.models.staging import stage_events
from touchpath.sinks.warehouse import Warehouse

LABELLED_SESSIONS = """
    select session_uid, customer, ts, medium,
        session_uid in (select session_uid from {conversions} where customer is not null) as converted
    from {sessions}
    where customer is not null
"""


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    return (scores.rank()[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def fit_logistic_newton(
    features: np.ndarray, labels: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit a ridge logistic regression and return the coefficients followed by the intercept."""
    design = np.column_stack([features, np.ones(len(labels))])
    ridge = np.diag([2 * penalty] * features.shape[1] + [0])
    weights = np.zeros(design.shape[1])
    for _ in range(30):
        probs = 1 / (1 + np.exp(-design @ weights))
        gradient = design.T @ (probs - labels) / len(labels) + ridge @ weights
        weights -= np.linalg.solve(
            (design.T * probs * (1 - probs)) @ design / len(labels) + ridge, gradient
        )
    return weights


def test_lift_minimises_penalised_loss(case):
    spark, data_dir = case
    sql = f"""
        with labelled as ({LABELLED_SESSIONS})
        select own.converted, list(distinct ifnull(seen.medium, '(none)')) as mediums
        from labelled as own join labelled as seen on seen.customer = own.customer and seen.ts <= own.ts
        group by own.session_uid, own.converted
    """
    examples = query_rows(data_dir, sql)
    mediums = sorted({medium for example in examples for medium in example["mediums"]})
    actual = rows(jobs.channel_lift_model(spark, data_dir))
    assert [row[0] for row in actual] == mediums
    if mediums:
        features = np.array(
            [
                [medium in example["mediums"] for medium in mediums]
                for example in examples
            ],
            dtype=int,
        )
        labels = np.array([example["converted"] for example in examples], dtype=int)
        *coefficients, intercept = fit_logistic_newton(features, labels, 0.005)
        for row, exposed, coefficient in zip(actual, features.T, coefficients):
            assert row[1:] == pytest.approx(
                (exposed.sum(), exposed @ labels, coefficient, intercept), abs=0.003
            )


def test_lift_handles_cookie_with_twenty_thousand_mediums(spark, tmp_path):
    count = 20_000
    events = [
        made_up.start(made_up.BOT_ID, step, step, medium=f"tag {step:05d}")
        for step in range(count)
    ]
    events += [made_up.start(f"v{n}", 0, medium="cpc") for n in range(2000)]
    events += [made_up.submit(f"v{n}", 1) for n in range(600)]
    _, exposed, _, coefficients, intercepts = map(
        np.array,
        zip(
            *rows(
                jobs.channel_lift_model(
                    spark, made_up.write_tables(tmp_path, web_events=events)
                )
            )
        ),
    )
    assert exposed.tolist() == [2000, *range(count, 0, -1)]
    logits = intercepts[0] + np.append(coefficients[0], np.cumsum(coefficients[1:]))
    visitor_prob, *bot_probs = (1 + np.tanh(logits / 2)) / 2
    loss_gradient = np.append(
        2000 * visitor_prob - 600, np.cumsum(bot_probs[::-1])[::-1]
    ) / (count + 2000)
    # The L2 penalty makes the loss 0.01-strongly convex, so this gradient norm bounds each coefficient's error by 0.01.
    assert (
        np.linalg.norm(
            np.append(loss_gradient + 0.01 * coefficients, loss_gradient[:2].sum())
        )
        < 1e-4
    )


def test_lift_has_no_coefficients_if_all_labels_are_equal(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, web_events=[made_up.start("v", 0), made_up.submit("v", 1)]
    )
    assert rows(jobs.channel_lift_model(spark, data_dir)) == [
        ("(none)", 1, 1, None, None)
    ]


def test_propensity_scores_every_held_out_session(case):
    spark, data_dir = case
    scored = jobs.conversion_propensity(spark, data_dir).toArrow()
    holdout_sql = (
        f"select * exclude (medium) from ({LABELLED_SESSIONS}) where ts >= '2024-04-01'"
    )
    assert_tables_equal(scored.drop("score"), query_arrow_table(data_dir, holdout_sql))
    assert all(0 < score < 1 for score in scored["score"].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_propensity_outperforms_per_medium_baseline_on_held_out_sessions(
    spark, data_root, scale, tmp_path
):
    data_dir = str(data_root / scale)
    result = jobs.conversion_propensity(spark, data_dir, str(tmp_path))
    sessions = query_pandas(data_dir, LABELLED_SESSIONS)
    training = sessions[sessions.ts < "2024-04-01"]
    scored = result.toPandas().merge(sessions[["session_uid", "medium"]])
    rates = training.groupby(training.medium.fillna("no medium")).converted.mean()
    baseline = (
        scored.medium.fillna("no medium").map(rates).fillna(training.converted.mean())
    )
    assert (
        area_under_curve(scored.score, scored.converted)
        >= area_under_curve(baseline, scored.converted) + 0.03
    )
    assert scored.score.mean() == pytest.approx(scored.converted.mean(), abs=0.06)

    saved_model = propensity.load(Warehouse(spark, str(tmp_path)))
    rescored = propensity.score(
        saved_model, propensity.session_features(staged_events(spark, data_dir))
    )
    assert_tables_equal(rescored.where("ts >= '2024-04-01'"), result)


def test_propensity_features_do_not_leak_events_at_or_after_session_start(spark):
    history = [
        made_up.start("v", 0, 1),
        made_up.submit("v", 5, 1),
        made_up.start("v", 100, 2, medium="cpc"),
    ]
    future_events = [
        made_up.submit("v", 100, 2),
        made_up.event("form_start", "v", 100, 2),
        made_up.event("file_download", "v", 101, 2),
        made_up.start("v", 101, 2, device={"category": "mobile"}),
        made_up.start("v", 200, 3),
    ]

    def build_features(events):
        sessions = propensity.session_features(
            stage_events(made_up.table(spark, "web_events", events))
        )
        return sessions.where("session_uid = 'v-2'").select(*propensity.FEATURES)

    assert_tables_equal(
        build_features(history + future_events), build_features(history)
    )


def test_high_cardinality_page_features_do_not_collide_with_medium_features(spark):
    null_cols = [
        f"string(null) as {name}"
        for name in propensity.FEATURES
        if name not in ("medium", "landing_page")
    ]
    sessions = spark.range(30_000).selectExpr(
        "string(id % 5) as medium", "string(id) as landing_page", *null_cols
    )
    encoded = (
        Pipeline(stages=propensity.build_feature_encoders())
        .fit(sessions)
        .transform(sessions)
    )
    mediums, pages = zip(
        *(row.features.indices for row in encoded.select("features").collect()),
        strict=True,
    )
    assert len(set(mediums)) == 5 and set(mediums).isdisjoint(pages)


def test_segments_include_visitor_engagement_metrics(case):
    spark, data_dir = case
    sql = """
        select anon_id, num_sessions, total_conversions,
            count(distinct event_timestamp) filter (event_name = 'file_download') as downloads,
            (epoch_us(last_seen_at) - epoch_us(first_seen_at)) // 86_400_000_000 as active_days
        from {analytics_user} join {stage_events} on user_pseudo_id = anon_id
        group by all
    """
    assert_tables_equal(
        jobs.visitor_segments(spark, data_dir).drop("segment"),
        query_arrow_table(data_dir, sql),
    )


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_segments_are_compact_and_converged(spark, data_root, scale):
    visitors = jobs.visitor_segments(spark, str(data_root / scale)).toPandas()
    log_metrics = np.log1p(visitors[list(segments.ENGAGEMENT_METRICS)])
    points = (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0)
    centroids = points.groupby(visitors.segment).mean()
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[np.arange(len(points)), visitors.segment]
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert assigned_distances.sum() <= 0.35 * (points.to_numpy() ** 2).sum()


@pytest.mark.parametrize("distinct", [1, 3, 5, 6])
def test_segment_count_is_min_of_k_and_distinct_points(spark, distinct):
    metrics = spark.range(60).select(
        *(
            least("id", lit(distinct - 1)).alias(name)
            for name in segments.ENGAGEMENT_METRICS
        )
    )
    assigned = segments.assign_segments(metrics, 5).distinct().collect()
    assert len(assigned) == distinct
    assert {row.segment for row in assigned} == set(range(min(distinct, 5)))


def test_best_match_agrees_with_brute_force_over_earlier_cookies(case):
    spark, data_dir = case
    profiles = matching.build_cookie_profiles(
        read_raw_events(spark, data_dir), stitched_identities(spark, data_dir)
    )
    model = matching.LinkModel.fit(profiles)
    cookies = profiles.orderBy("first_seen_at", "user_pseudo_id").toArrow().to_pylist()
    value_counts = Counter(
        (attr, cookie[attr]) for cookie in cookies for attr in matching.MATCH_ATTRIBUTES
    )

    def score_pair(cookie: dict, other: dict) -> float:
        shared_attrs = [
            attr
            for attr in model.kept
            if cookie[attr] is not None and cookie[attr] == other[attr]
        ]
        gap_seconds = (
            cookie["first_seen_at"].timestamp() - other["first_seen_at"].timestamp()
        )
        half_lives = gap_seconds / 3600 / model.median_hours
        odds = (
            model.per_cookie
            / model.cookies
            * log(2)
            / model.median_hours
            * model.span_hours
            * 0.5**half_lives
        )
        for attr, retention_rate in model.kept.items():
            inverse_freq = (
                model.showing[attr] / (value_counts[attr, cookie[attr]] - 1)
                if attr in shared_attrs
                else 0
            )
            odds *= 1 - retention_rate + retention_rate * inverse_freq
        return (
            odds / (1 + odds)
            if shared_attrs and cookie["anon_id"] != other["anon_id"]
            else -1
        )

    best_probs = {
        cookie["user_pseudo_id"]: max(
            (score_pair(cookie, other) for other in cookies[:index]), default=-1
        )
        for index, cookie in enumerate(cookies)
    }
    actual = dict(
        rows(model.likeliest_partners(profiles).select("user_pseudo_id", "probability"))
    )
    assert actual == pytest.approx(
        {cookie: prob for cookie, prob in best_probs.items() if prob >= 0}
    )


def test_link_probabilities_are_calibrated_on_held_out_identities(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    identities = stitched_identities(spark, data_dir)
    identity_by_cookie = dict(identities.select("user_pseudo_id", "anon_id").collect())
    masked_df = identities.withColumn(
        "anon_id", expr("if(hash(anon_id) < 0, anon_id, user_pseudo_id)")
    )
    links = matching.propose_links(
        matching.build_cookie_profiles(read_raw_events(spark, data_dir), masked_df), 0
    ).toPandas()
    is_correct = links.user_pseudo_id.map(
        identity_by_cookie
    ) == links.linked_pseudo_id.map(identity_by_cookie)
    assert is_correct.sum() >= 20
    assert is_correct[links.probability >= 0.01].mean() >= 3 * is_correct.mean()
    assert 0.5 <= is_correct.sum() / links.probability.sum() <= 2


def test_proposed_links_are_filtered_by_probability_threshold(spark, sample_dir):
    probs = [
        prob
        for (prob,) in rows(
            jobs.identity_probabilistic_match(spark, sample_dir).select("probability")
        )
    ]
    assert 0 < len(probs) < 10 and min(probs) >= 0.1


def test_nothing_is_proposed_without_a_known_link(spark, tmp_path):
    events = [made_up.start(cookie, 0, gclid="same") for cookie in "ab"]
    assert jobs.identity_probabilistic_match(
        spark, made_up.write_tables(tmp_path, web_events=events), 0
    ).isEmpty()
