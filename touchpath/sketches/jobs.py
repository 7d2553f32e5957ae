"""Jobs that estimate reach, overlap, conversion lag and heavy hitters from the events in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from touchpath.models import attribution
from touchpath.models.inputs import read_journeys, staged_events
from touchpath.sinks.warehouse import Warehouse
from touchpath.sketches import audiences, distributions

REACH_SKETCHES_TABLE = "analytics.daily_reach_sketches"


def approx_channel_reach(
    spark: SparkSession, data_dir: str, target: str | None = None, days: int = 28
) -> DataFrame:
    """Store a small sketch per day and channel, and estimate rolling reach from the sketches alone.

    Daily distinct counts aren't additive, but their sketches can be merged. Returns one row per UTC day
    and channel, with the visitor and converter counts over the trailing ``days``.
    """
    sketches = Warehouse(spark, target).publish(
        REACH_SKETCHES_TABLE, audiences.daily_sketches(staged_events(spark, data_dir))
    )
    return audiences.rolling_reach(sketches, days)


def approx_medium_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many visitors each pair of mediums has in common.

    A large overlap means paying twice for the same audience. Returns one row per pair of mediums, including
    pairs with no overlap.
    """
    return audiences.medium_overlap(staged_events(spark, data_dir))


def approx_time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time from first touch to conversion, per first-touch channel.

    Use this to size the lookback window. The 50th, 90th and 99th percentiles are approximate; the count and
    the maximum are exact.
    """
    return distributions.conversion_lags(
        attribution.first_touch(read_journeys(spark, data_dir))
    )


def approx_heavy_hitters(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find the visitors, pages and referrers that dominate event volume, such as bots and faulty tags.

    Use this to detect them before they distort attribution. Returns every value that occurs in more than
    ``share`` of the staged events, with its approximate count.
    """
    dimensions = ["user_pseudo_id", "page_location", "page_referrer"]
    return distributions.heavy_hitters(
        staged_events(spark, data_dir), dimensions, share
    )
