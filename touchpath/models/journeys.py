"""Customer journeys: sessions and conversions on one timeline, the shared input to all attribution models.

A conversion's touches are the sessions of the same non-null customer that started strictly before
it. Sessions are numbered by ``step``, and a conversion has the step of the last preceding session.
Its touches are therefore steps 1 through its own step, which can be determined without a join.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from touchpath.functions.sql_text import is_in
from touchpath.models import activity
from touchpath.models.activity import (
    ACTIVITY_ID,
    FORM_SUBMITTED,
    IS_SESSION,
    SESSION_STARTED,
)
from touchpath.operators.ranges import range_join
from touchpath.operators.skew import HotKeys
from touchpath.operators.timeline import Timeline, running_count, earlier, overall
from touchpath.sources.scratch import materialize_if_expensive

CHANNEL = ("source", "medium")
CAMPAIGN = (*CHANNEL, "campaign")

IS_ATTRIBUTED = "not is_session and customer is not null and step > 0"

# Fields stored in a conversion's first-touch and last-touch structs, if present in the input.
_TOUCH_FIELDS = (*CAMPAIGN, "gclid", "anonymous_customer_id")


def _touch_struct(df: DataFrame, condition: str = "true") -> str:
    """Return SQL for a struct that sorts in journey order, null unless the row is a session matching ``condition``."""
    fields = [
        "ts",
        "session_uid",
        *(name for name in _TOUCH_FIELDS if name in df.columns),
    ]
    return f"if(is_session and ({condition}), struct({', '.join(fields)}), null)"


@dataclass(frozen=True, eq=False)
class Journeys:
    """Sessions and conversions with ``customer``, ``ts``, ``is_session``, ``session_uid`` and any attribute columns.

    Spark prunes the following derived columns unless a query uses them. ``step`` is the customer's running
    session count, ``leg`` counts conversions before the row and ``conversions_ahead`` counts the rest.
    ``previous_session_at`` is a timestamp. Conversions have their ``first`` and ``last`` touch as structs.
    """

    timeline: Timeline

    @classmethod
    def of(cls, df: DataFrame, hot: HotKeys | None = None) -> Journeys:
        """Order and number the rows. Conversions sort first on timestamp ties, so touches are strictly earlier."""
        timeline = Timeline.of(
            df, ["customer"], ["ts", "is_session", "session_uid"], hot
        ).running(
            step=running_count("is_session"),
            leg=earlier("sum", "int(not is_session)"),
            conversions_ahead=overall("sum", "int(not is_session)"),
            previous_session_at=earlier("max", "if(is_session, ts, null)"),
            first=earlier("min", _touch_struct(df)),
            last=earlier("max", _touch_struct(df)),
        )
        final_timeline = timeline.with_columns(
            leg="nvl(leg, 0)",
            conversions_ahead="conversions_ahead - nvl(leg, 0)",
            first="if(is_session, null, first)",
            last="if(is_session, null, last)",
        )
        return cls(final_timeline)

    @classmethod
    def from_activities(
        cls, activities: DataFrame, hot: HotKeys | None = None
    ) -> Journeys:
        """Build journeys from flat web activities. All except session starts are conversions with a ``conversion_id``."""
        passthrough_columns = [
            column
            for column in activities.columns
            if column not in ("activity", "instant")
        ]
        derived_columns = (
            f"{IS_SESSION} as is_session",
            f"if({IS_SESSION}, null, {ACTIVITY_ID}) as conversion_id",
        )
        return cls.of(
            activities.selectExpr(*passthrough_columns, *derived_columns), hot
        )

    @classmethod
    def from_events(
        cls,
        events: DataFrame,
        through: str = "campaign",
        identities: DataFrame | None = None,
        **extra: str,
    ) -> Journeys:
        """Build journeys directly from staged events. See ``distinct_activities`` for the arguments."""
        activities = activity.distinct_activities(events, through=through, **extra)
        return cls.from_activities(
            activities
            if identities is None
            else activity.resolve_customers(activities, identities)
        )

    @classmethod
    def from_stream(
        cls,
        stream: DataFrame,
        conversion: str = FORM_SUBMITTED.activity,
        hot: HotKeys | None = None,
    ) -> Journeys:
        """Build journeys from an activity stream, using any web activity as the ``conversion``.

        If the ``hot`` customer keys are provided, a persisted stream is read in place without materializing a copy.
        """
        activities = stream.where(
            is_in("activity", [SESSION_STARTED.activity, conversion])
        )
        features = ["session_uid", *CAMPAIGN]
        flattened = activity.with_features(activities, *features)
        return cls.from_activities(
            flattened.selectExpr("activity", "customer", "ts", *features), hot
        )

    @property
    def sessions(self) -> DataFrame:
        """All sessions."""
        return self.timeline.rows.where("is_session")

    @property
    def converting_sessions(self) -> DataFrame:
        """One row per ``session_uid`` with a conversion, with its earliest conversion time as ``converted_at``."""
        conversions = self.timeline.rows.where("not is_session")
        return (
            conversions.groupBy("session_uid")
            .agg({"ts": "min"})
            .toDF("session_uid", "converted_at")
        )

    @property
    def attributed(self) -> DataFrame:
        """Conversions with at least one touch, with their timestamp as ``conversion_at`` and touch count as ``touches``."""
        return self.timeline.rows.where(IS_ATTRIBUTED).withColumnsRenamed(
            {"ts": "conversion_at", "step": "touches"}
        )

    @property
    def converter(self) -> str:
        """SQL for the ``customer`` grouping key of credit aggregations, needed only up to the last conversion.

        Splitting hot keys forces another shuffle, so later rows get a null key and are pre-aggregated before it.
        Otherwise rows are already partitioned by customer, and any other expression would lose that partitioning.
        """
        return (
            "if(conversions_ahead > 0, customer, null) as customer"
            if self.timeline.hot
            else "customer"
        )

    def identified(self) -> Journeys:
        """Filter out rows with a null customer."""
        return Journeys(self.timeline.where("customer is not null"))

    def converting(self) -> Journeys:
        """Filter to the rows that affect credit: each non-null customer's journey through its last conversion."""
        return Journeys(
            self.timeline.where("customer is not null and conversions_ahead > 0")
        )

    def with_columns(self, **columns: str | Column) -> Journeys:
        """Add attribute columns."""
        return Journeys(self.timeline.with_columns(**columns))

    def with_last(self, name: str, condition: str) -> Journeys:
        """Add the latest preceding session matching ``condition``, as a struct with the same schema as ``last``."""
        return Journeys(
            self.timeline.running(
                **{name: earlier("max", _touch_struct(self.timeline.rows, condition))}
            )
        )

    def stored(self) -> Journeys:
        """Materialize the journeys so that multiple models can reuse them."""
        return Journeys(self.timeline.stored())

    def paths(self) -> Paths:
        """Return the attributed conversions and the sessions that are their touches."""
        path_rows = self.converting().timeline.rows.where("step > 0")
        df = materialize_if_expensive(
            path_rows.drop("leg", "conversions_ahead", "first", "last")
        )
        conversions = df.where("not is_session").selectExpr(
            "conversion_id",
            "customer",
            "ts as conversion_at",
            "step as touches",
            "previous_session_at as last_touch_at",
        )
        sessions = df.where("is_session").drop(
            "is_session", "conversion_id", "previous_session_at"
        )
        return Paths(
            conversions,
            sessions.withColumnRenamed("ts", "activity_at"),
            self.timeline.hot.largest,
        )


@dataclass(frozen=True, eq=False)
class Paths:
    """Conversions and numbered sessions, ready to join. ``longest`` is an approximate upper bound on journey length."""

    conversions: DataFrame
    sessions: DataFrame
    longest: int

    def touches(self, last: int | str = "touches") -> DataFrame:
        """Return one row per conversion and touch, optionally limited to each conversion's ``last`` N touches.

        ``last`` is an integer or a column of ``conversions``. The join generates at most one block of
        extra candidate pairs at each end of the range.
        """
        return range_join(
            self.conversions,
            self.sessions,
            keys=["customer"],
            position="step",
            low=f"greatest(1, touches - {last} + 1)",
            high="touches",
            longest=last if isinstance(last, int) else self.longest,
        )
