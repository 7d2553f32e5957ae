"""Extract typed columns from the JSON feature payloads sent by upstream systems."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from touchpath.functions.json_text import (
    is_json_object,
    parse_json_members,
    member_integer,
    member_text,
)


def unpack_features(
    activities: DataFrame, texts: Sequence[str] = (), integers: Sequence[str] = ()
) -> DataFrame:
    """Replace ``feature_json`` with a ``readable`` flag and one column per requested top-level feature.

    A feature is null if the payload is not a well-formed JSON object, or if its value is missing or invalid.
    """
    payload = col("feature_json")
    members = col("_members")
    parsed = activities.withColumn(
        "_members", when(is_json_object(payload), parse_json_members(payload))
    )
    columns = {"readable": members.isNotNull()}
    columns |= {name: member_text(members, name) for name in texts}
    columns |= {name: member_integer(members, name) for name in integers}
    return parsed.withColumns(columns).drop("feature_json", "_members")
