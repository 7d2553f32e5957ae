"""Predict a session's conversion probability from features available at session start."""

from __future__ import annotations

from datetime import datetime
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from touchpath.functions.times import DAY, instant, to_micros, micros_between
from touchpath.models.journeys import Journeys
from touchpath.operators.timeline import running_count
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.tables import create_literal_df

MODEL_METADATA_KEY = "models.conversion_propensity"

# Hash each feature group separately, so high-cardinality landing pages cannot collide with the few channels.
FEATURE_SPACES = {
    (
        "medium",
        "has_ad_click",
        "device",
        "sessions_band",
        "conversions_band",
        "pause_band",
    ): 2
    ** 12,
    ("source", "campaign"): 2**12,
    ("landing_page",): 2**12,
}
FEATURES = tuple(feature for space in FEATURE_SPACES for feature in space)


def _log2_bucket(value_expr: str) -> str:
    """Bucket a value into categories 0, 1, 2-3, 4-7, ..., 64+. Extreme counts from bots share the top bucket."""
    return f"string(least(ceil(log2(1 + {value_expr})), 7))"


def session_features(events: DataFrame) -> DataFrame:
    """Return each identified session's ``FEATURES`` and its first conversion time, if any.

    The features come from the session's start and from strictly earlier activities only.
    """
    device = "min(struct(ts, device_category)).device_category"
    journeys = Journeys.from_events(
        events.where("user_pseudo_id is not null"), through="link", device=device
    )
    timeline = journeys.timeline.running(
        ["ts"], simultaneous=running_count("not is_session")
    )
    gap_days = micros_between("previous_session_at", "ts") / to_micros(DAY)
    sessions = timeline.rows.where("is_session").withColumn("pause", gap_days)
    return sessions.join(
        journeys.converting_sessions, "session_uid", "left"
    ).selectExpr(
        "session_uid",
        "customer",
        "ts",
        "converted_at",
        "source",
        "medium",
        "campaign",
        "nvl(gclid != '', false) as has_ad_click",
        "regexp_extract(link, '^[^?#]*', 0) as landing_page",
        "device",
        f"{_log2_bucket('step - 1')} as sessions_band",
        f"{_log2_bucket('leg - simultaneous')} as conversions_band",
        f"if(pause is null, null, {_log2_bucket('pause')}) as pause_band",
    )


def build_feature_encoders() -> list[Transformer]:
    """Build the pipeline stages that encode a session's categorical columns as a single ``features`` vector."""
    hashers = [
        FeatureHasher(
            inputCols=list(space),
            outputCol=f"{space[0]}_slots",
            numFeatures=num_features,
        )
        for space, num_features in FEATURE_SPACES.items()
    ]
    return [
        *hashers,
        VectorAssembler(
            inputCols=[hasher.getOutputCol() for hasher in hashers],
            outputCol="features",
        ),
    ]


def train(sessions: DataFrame, as_of: datetime, penalty: float = 1e-3) -> PipelineModel:
    """Fit a logistic regression on hashed categorical features, using only data from before ``as_of``."""
    label = (
        coalesce(col("converted_at") < instant(as_of), lit(False))
        .cast("int")
        .alias("label")
    )
    examples = (
        sessions.where(col("ts") < instant(as_of))
        .groupBy(*FEATURES, label)
        .agg(count("*").alias("weight"))
    )
    # Laplace smoothing: one featureless example per label keeps the fit well defined on any training set.
    prior = create_literal_df(
        sessions.sparkSession, [(0, 1), (1, 1)], "label int, weight long"
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False, tol=1e-4
    )
    return Pipeline(stages=[*build_feature_encoders(), estimator]).fit(
        examples.unionByName(prior, allowMissingColumns=True)
    )


def score(model: PipelineModel, sessions: DataFrame) -> DataFrame:
    """Return each session's predicted conversion probability and actual outcome."""
    return model.transform(sessions).select(
        "session_uid",
        "customer",
        "ts",
        col("converted_at").isNotNull().alias("converted"),
        vector_to_array("probability")[1].alias("score"),
    )


def save(model: PipelineModel, warehouse: Warehouse) -> None:
    """Save the model to the warehouse and mark it as the current version."""
    version = uuid4().hex
    with warehouse.change() as transaction:
        model.save(f"{warehouse.location(MODEL_METADATA_KEY)}/{version}")
        transaction.notes[MODEL_METADATA_KEY] = version


def load(warehouse: Warehouse) -> PipelineModel:
    """Load the current model version from the warehouse."""
    return PipelineModel.load(
        f"{warehouse.location(MODEL_METADATA_KEY)}/{warehouse.notes[MODEL_METADATA_KEY]}"
    )
