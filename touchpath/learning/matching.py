"""Propose links between cookies that are not connected by a sign-in or logged link.

This is frequency-weighted probabilistic record linkage, following Fellegi and Sunter (1969). Known
identities are used to estimate how often a person's next cookie retains an attribute, and how soon it
appears. Rarer shared values raise a pair's score, and longer time gaps lower it.

An extra matching attribute or a shorter gap never lowers a pair's odds. A cookie's best earlier match is
therefore, for some attribute subset, the latest cookie of another identity that matches on that subset.
One pass over each subset's timeline finds the exact result without a pairwise self-join.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    exp,
    explode,
    expr,
    lit,
    ln,
    percentile,
    struct,
    when,
    xxhash64,
)

from touchpath.functions.times import HOUR, to_micros, micros_between
from touchpath.models.staging import stage_events
from touchpath.operators.skew import salted_join
from touchpath.operators.timeline import Timeline, earlier, overall
from touchpath.sources.scratch import materialize

# The staged columns for each attribute. An event has an attribute if its first column is non-empty.
MATCH_ATTRIBUTES = {
    "country": ("country",),
    "device": ("operating_system", "device_category"),
    "channel": ("source", "medium"),
    "ad_click": ("gclid",),
}


def build_cookie_profiles(raw_events: DataFrame, identities: DataFrame) -> DataFrame:
    """Return each cookie's ``anon_id``, ``first_seen_at``, first value per attribute, and that value's frequency."""
    cookie_events = raw_events.where("user_pseudo_id != ''").withColumn(
        "operating_system", col("device.operating_system")
    )
    events = stage_events(cookie_events, keep=["operating_system"])

    def first_value(fields: tuple[str, ...]) -> Column:
        observation = struct("event_timestamp", xxhash64(*fields).alias("value"))
        return F.min(when(col(fields[0]) != "", observation))["value"]

    attributes = events.groupBy("user_pseudo_id").agg(
        *(first_value(fields).alias(name) for name, fields in MATCH_ATTRIBUTES.items())
    )
    identity_lookup = identities.select("user_pseudo_id", "anon_id", "first_seen_at")
    cookies = materialize(attributes.join(identity_lookup, "user_pseudo_id"))
    profiles = cookies
    for attr in MATCH_ATTRIBUTES:
        value_counts = cookies.groupBy(attr).agg(count("*").alias(f"{attr}_holders"))
        profiles = salted_join(
            profiles, value_counts, [attr], "left", skewed_like=cookies
        )
    return materialize(profiles)


def _with_previous_cookie(cookies: DataFrame, keys: list[str]) -> Timeline:
    """Partition by ``keys`` and add the partition's row count as ``peers`` and the previous cookie as ``other``."""
    order_by = ["first_seen_at", "user_pseudo_id"]
    previous = earlier(
        "max", f"struct({', '.join([*order_by, 'anon_id', *MATCH_ATTRIBUTES])})"
    )
    return Timeline.of(cookies, keys, order_by).running(
        peers=overall("sum", "1"), other=previous
    )


def _attribute_matches(attr: str) -> Column:
    return col(attr) == col(f"other.{attr}")


def _hours_apart() -> Column:
    return micros_between("other.first_seen_at", "first_seen_at") / to_micros(HOUR)


@dataclass(frozen=True)
class LinkModel:
    """Record linkage model for consecutive cookies of the same person.

    ``kept`` is the probability that the next cookie retains an attribute rather than drawing it at random, and
    ``showing`` is the number of cookies where the attribute is non-null. Subsequent cookies appear at a rate of
    ``per_cookie`` with a median gap of ``median_hours``. All cookies are first seen within ``span_hours``.
    """

    kept: dict[str, float]
    showing: dict[str, int]
    cookies: int
    per_cookie: float
    median_hours: float
    span_hours: float

    @classmethod
    def fit(cls, profiles: DataFrame) -> LinkModel:
        """Fit on consecutive cookie pairs, weighted so that each identity's pairs have a total weight of 1."""
        pairs = _with_previous_cookie(profiles, ["anon_id"]).rows.where(
            "other is not null"
        )
        pair_weight = 1 / (col("peers") - 1)

        def weighted_count(condition: Column) -> Column:
            return coalesce(F.sum(when(condition, pair_weight)), lit(0.0))

        pair_stats = pairs.agg(
            weighted_count(lit(True)).alias("pairs"),
            # Round to whole hours to bound the number of distinct values the exact median holds in memory.
            percentile(F.round(_hours_apart()), 0.5, ceil(pair_weight * 2**20)).alias(
                "median_hours"
            ),
            # Smooth with one pseudo-mismatch so that a single attribute can never rule out a pair.
            *(
                (
                    weighted_count(_attribute_matches(attr))
                    / (weighted_count(col(attr).isNotNull()) + 1)
                ).alias(attr)
                for attr in MATCH_ATTRIBUTES
            ),
        ).first()
        global_stats = profiles.agg(
            count("*").alias("cookies"),
            (
                micros_between("min(first_seen_at)", "max(first_seen_at)")
                / to_micros(HOUR)
            ).alias("span_hours"),
            *(
                struct(count(attr), avg(col(f"{attr}_holders") - 1)).alias(attr)
                for attr in MATCH_ATTRIBUTES
            ),
        ).first()
        non_null_counts = {attr: global_stats[attr][0] for attr in MATCH_ATTRIBUTES}
        chance_agreement = {
            attr: (
                global_stats[attr][1] / non_null_counts[attr]
                if non_null_counts[attr]
                else 0.0
            )
            for attr in MATCH_ATTRIBUTES
        }
        return cls(
            kept={
                attr: max(
                    0.0,
                    (pair_stats[attr] - chance_agreement[attr])
                    / (1 - chance_agreement[attr]),
                )
                for attr in MATCH_ATTRIBUTES
            },
            showing=non_null_counts,
            cookies=max(global_stats.cookies, 1),
            per_cookie=pair_stats.pairs / max(global_stats.cookies, 1),
            median_hours=max(pair_stats.median_hours or 0.0, 1.0),
            span_hours=max(global_stats.span_hours or 0.0, 1.0),
        )

    def log_odds(self) -> Column:
        """Return the log odds that a cookie follows ``other``, or null if the training data had no links."""
        decay = log(2) / self.median_hours
        base_log_odds = ln(
            lit(self.per_cookie / self.cookies * decay * self.span_hours)
        )
        match_weights = [
            when(
                _attribute_matches(attr),
                ln(
                    1
                    - retention
                    + retention * self.showing[attr] / (col(f"{attr}_holders") - 1)
                ),
            ).otherwise(log(1 - retention))
            for attr, retention in self.kept.items()
        ]
        return sum(match_weights, base_log_odds - decay * _hours_apart())

    def likeliest_partners(self, profiles: DataFrame) -> DataFrame:
        """Return each cookie's best match among earlier cookies of other identities that share an attribute."""
        subsets = [
            attrs
            for size in range(len(MATCH_ATTRIBUTES))
            for attrs in combinations(MATCH_ATTRIBUTES, size + 1)
        ]
        blocking_keys = [
            when(
                expr(" and ".join(f"{attr} is not null" for attr in attrs)),
                xxhash64(lit(index), *attrs),
            )
            for index, attrs in enumerate(subsets)
        ]
        blocked = profiles.withColumn("block", explode(array(*blocking_keys))).where(
            "block is not null"
        )
        match = struct(
            self.log_odds().alias("log_odds"),
            col("other.user_pseudo_id").alias("linked_pseudo_id"),
            concat_ws(
                ", ",
                *(when(_attribute_matches(attr), attr) for attr in MATCH_ATTRIBUTES),
            ).alias("shared_traits"),
            _hours_apart().alias("hours_apart"),
        )
        # Forward-fill the latest cookie of a different identity across consecutive cookies of the same identity.
        timeline = _with_previous_cookie(blocked, ["block"]).with_columns(
            other=when(~_attribute_matches("anon_id"), col("other"))
        )
        timeline = timeline.running(stranger=earlier("max", "other")).with_columns(
            other="nvl(other, stranger)"
        )
        candidates = timeline.rows.where("other is not null")
        best_matches = (
            candidates.groupBy("user_pseudo_id")
            .agg(F.max(match).alias("match"))
            .select("user_pseudo_id", "match.*")
        )
        return best_matches.withColumn(
            "probability", 1 / (1 + exp(-col("log_odds")))
        ).drop("log_odds")


def propose_links(profiles: DataFrame, min_probability: float) -> DataFrame:
    """Return the best matches that would merge two identities, for manual review. Identity stitching ignores them.

    The ``probability`` assumes that unlinked subsequent cookies are as common as linked ones.
    """
    matches = LinkModel.fit(profiles).likeliest_partners(profiles)
    return matches.where(col("probability") >= min_probability)
