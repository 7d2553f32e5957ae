"""Test learned attribution models against brute-force references and synthetic data with known effects."""

from __future__ import annotations

from collections import Counter
from functools import cache
from itertools import combinations
from math import comb, exp
from random import Random

import numpy as np
import pytest

from tests import made_up
from tests.comparison import assert_tables_equal, expected_result, rows, query_rows
from touchpath.learning import jobs, markov
from touchpath.learning.hazard import HazardModel
from touchpath.learning.state_reduction import BLOCK_SIZE
from touchpath.models.inputs import read_journeys
from touchpath.models.journeys import Journeys
from touchpath.models.staging import stage_events

START = ("start",)
CONVERTED = ("converted",)
LOST = ("lost",)


def reference_transition_counts(data_dir: str) -> Counter:
    sql = """
        select list(struct_pack(medium, closes := last_touch_conversions > 0) order by ts, session_uid) as sessions
        from {attribution_by_session}
        where customer is not null
        group by customer
    """
    transitions = Counter()
    for customer in query_rows(data_dir, sql):
        state = START
        for session in customer["sessions"]:
            transitions[state, session["medium"]] += 1
            state = session["medium"]
            if session["closes"]:
                transitions[state, CONVERTED] += 1
                state = START
        if state != START:
            transitions[state, LOST] += 1
    return transitions


def conversion_probability(transitions: Counter, removed_state=LOST) -> float:
    states = list(
        {
            START,
            CONVERTED,
            *(state for transition in transitions for state in transition),
        }
    )
    matrix = np.zeros((len(states), len(states)))
    for (origin, target), count in transitions.items():
        matrix[states.index(origin), states.index(target)] = count
    matrix /= np.maximum(matrix.sum(axis=1, keepdims=True), 1)
    if removed_state in states:
        matrix[:, states.index(removed_state)] = 0
    return np.linalg.inv(np.eye(len(states)) - matrix)[
        states.index(START), states.index(CONVERTED)
    ]


def test_markov_matches_brute_force_removal_effects(case):
    spark, data_dir = case
    transitions = reference_transition_counts(data_dir)
    actual = jobs.attribution_markov(spark, data_dir).collect()
    assert Counter(row.medium for row in actual) == Counter(
        {origin for origin, _ in transitions} - {START}
    )
    baseline = conversion_probability(transitions)
    for row in actual:
        probability_without = conversion_probability(transitions, row.medium)
        assert row.sessions == sum(
            count for (origin, _), count in transitions.items() if origin == row.medium
        )
        assert row[2:5] == pytest.approx(
            (baseline, probability_without, 1 - probability_without / baseline),
            abs=1e-9,
        )
        assert row.credit_share == pytest.approx(
            row.removal_effect / sum(other.removal_effect for other in actual)
        )


def test_markov_is_independent_of_tile_size(spark, hostile_dir):
    journeys = read_journeys(spark, hostile_dir, "medium").stored()
    assert_tables_equal(
        markov.removal_effects(journeys, tile_states=4),
        markov.removal_effects(journeys),
    )


def test_markov_handles_long_tail_of_mediums(spark, tmp_path):
    rng, events = Random(7), []
    for visitor in map(str, range(5000)):
        mediums = [rng.choice(["cpc", "email"]), f"typo {rng.randrange(10_000)}"]
        rng.shuffle(mediums)
        events += [
            made_up.start(visitor, step, step, medium=medium)
            for step, medium in enumerate(mediums)
        ]
        events += [made_up.submit(visitor, 9)] * (rng.random() < 0.3)
    assert_removal_effects_match_iteration(
        spark, made_up.write_tables(tmp_path, web_events=events)
    )


def test_markov_handles_thousands_of_interconnected_mediums(spark, tmp_path):
    rng, events = Random(8), []
    for visitor in map(str, range(3000)):
        events += [
            made_up.start(visitor, step, step, medium=f"m{rng.randrange(3200)}")
            for step in range(9)
        ]
        events += [made_up.submit(visitor, 9)] * (rng.random() < 0.3)
    assert_removal_effects_match_iteration(
        spark, made_up.write_tables(tmp_path, web_events=events)
    )


def assert_removal_effects_match_iteration(spark, data_dir: str) -> None:
    """Check removal effects for a sample of mediums in a large chain using fixed-point iteration."""
    effects = (
        jobs.attribution_markov(spark, data_dir).orderBy("sessions", "medium").collect()
    )
    assert len(effects) > 3 * BLOCK_SIZE
    transitions = reference_transition_counts(data_dir)
    state_index = {
        state: index
        for index, state in enumerate({state for pair in transitions for state in pair})
    }
    origin, target = (
        np.array([state_index[pair[endpoint]] for pair in transitions])
        for endpoint in (0, 1)
    )
    counts = np.array(list(transitions.values()))
    for row in (*effects[::500], effects[-1]):
        transition_probs = np.where(
            target == state_index[row.medium],
            0,
            counts / np.bincount(origin, counts)[origin],
        )
        conversion_probs = np.zeros(len(state_index))
        for _ in range(400):
            conversion_probs[state_index[CONVERTED]] = 1
            conversion_probs = np.bincount(
                origin, transition_probs * conversion_probs[target], len(state_index)
            )
        assert row.probability_without == pytest.approx(
            conversion_probs[state_index[START]], abs=1e-9
        )


def test_markov_assigns_zero_credit_without_conversions(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path, web_events=[made_up.start("v", 0, medium="converted")]
    )
    assert rows(jobs.attribution_markov(spark, data_dir)) == [
        ("converted", 1, 0.0, 0.0, 0.0, 0.0)
    ]


def test_shapley_matches_sum_over_all_coalitions(case):
    spark, data_dir = case
    sql = """
        with visits as (
            select customer, ts, ifnull(medium, '(none)') as medium from {sessions} where customer is not null
        ),
        leaders as (select medium from visits group by medium order by count(*) desc, medium limit 8),
        converters as (select customer, min(ts) as converted_at from {conversions} group by customer),
        named as (select *, if(medium in (from leaders), medium, '(other)') as player from visits)
        select
            list(player) as players,
            list(player) filter (converted_at is null or ts < converted_at) as exposure,
            converted_at is not null as converted
        from named left join converters using (customer)
        group by customer, converted_at
    """
    customers = query_rows(data_dir, sql)
    players = {player for customer in customers for player in customer["players"]}
    exposures = [
        (set(customer["exposure"]), customer["converted"])
        for customer in customers
        if customer["exposure"]
    ]

    @cache
    def payoff(coalition: frozenset) -> float:
        outcomes = [
            converted for exposure, converted in exposures if exposure <= coalition
        ]
        return sum(outcomes) / max(len(outcomes), 1)

    actual = rows(jobs.attribution_shapley(spark, data_dir))
    assert [row[0] for row in actual] == sorted(players)
    for player, visitors, value in actual:
        coalitions = [
            frozenset(c)
            for size in range(len(players))
            for c in combinations(players - {player}, size)
        ]
        contributions = [
            (payoff(c | {player}) - payoff(c)) / comb(len(players) - 1, len(c))
            for c in coalitions
        ]
        assert value == pytest.approx(sum(contributions) / len(players), abs=1e-12)
        assert visitors == sum(player in exposure for exposure, _ in exposures)


def test_confidence_intervals_match_normal_approximation_and_are_deterministic(case):
    spark, data_dir = case
    sql = """
        with credit as {attribution_linear},
        parts as (
            select mediums.medium, sum(credit_weight) as whole,
                sum(if(credit.medium is not distinct from mediums.medium, credit_weight, 0)) as part
            from credit, (select distinct medium from credit) as mediums
            group by customer, mediums.medium
        ),
        shares as (select *, sum(part) over w / sum(whole) over w as share from parts window w as (partition by medium))
        select medium, count(*) filter (part > 0) as converters, max(share) as share,
            sqrt(sum((part - shares.share * whole) ** 2)) / sum(whole) as error
        from shares
        group by medium
    """
    expected = {row["medium"]: row for row in query_rows(data_dir, sql)}
    intervals = jobs.attribution_confidence_intervals(spark, data_dir).toArrow()
    assert len(intervals) == len(expected)
    for medium, converters, share, low, high in rows(intervals):
        std_error = expected[medium]["error"]
        assert (converters, share) == pytest.approx(
            (expected[medium]["converters"], expected[medium]["share"])
        )
        assert 0 <= low <= high <= 1
        if converters >= 100:
            assert (low, high) == pytest.approx(
                (share - 1.96 * std_error, share + 1.96 * std_error), abs=std_error
            )
    assert_tables_equal(
        jobs.attribution_confidence_intervals(spark, data_dir), intervals
    )


def test_data_driven_credit_covers_every_touch_and_sums_to_one(case):
    spark, data_dir = case
    credit = jobs.attribution_data_driven(spark, data_dir).toArrow()
    assert_tables_equal(
        credit.drop("credit_weight"),
        expected_result(data_dir, "attribution_linear").drop("credit_weight"),
    )
    weights = credit.to_pandas().groupby("conversion_id")["credit_weight"]
    assert np.allclose(weights.sum(), 1) and (weights.min() > 0).all()


def test_data_driven_model_recovers_true_strengths(spark):
    true_strengths = {"demo": 0.9, "email": 0.25, "banner": 0.03}
    rng, events = Random(3), []
    for visitor in map(str, range(4000)):
        mediums = rng.choices(list(true_strengths), k=rng.randint(1, 3))
        events += [
            made_up.start(visitor, 0, session, medium=medium)
            for session, medium in enumerate(mediums)
        ]
        if rng.random() > exp(-sum(true_strengths[medium] for medium in mediums)):
            events.append(made_up.submit(visitor, 1))
    model = HazardModel.fit(
        Journeys.from_events(
            stage_events(made_up.table(spark, "web_events", events))
        ).stored()
    )
    assert dict(rows(model.strengths.select("medium", "strength"))) == pytest.approx(
        true_strengths, abs=0.06
    )


def test_hazard_model_fits_rare_medium_and_raises_if_not_converged(spark):
    events = [made_up.start(f"{n}", 0, medium=f"m{n % 70}") for n in range(70 * 20)]
    events += [made_up.start(f"w{n}", 0, medium="webinar") for n in range(15)]
    events += [made_up.submit(f"w{n}", 1) for n in range(12)]
    journeys = Journeys.from_events(
        stage_events(made_up.table(spark, "web_events", events))
    ).stored()
    strengths = dict(
        rows(HazardModel.fit(journeys).strengths.select("medium", "strength"))
    )
    assert len(strengths) == 71 and strengths.pop("webinar") > 50 * max(
        strengths.values()
    )
    with pytest.raises(RuntimeError, match="not converged"):
        HazardModel.fit(journeys, max_passes=2)
