"""Readers that load shared job inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchpath.models import identity, staging, stitching
from touchpath.models.journeys import Journeys
from touchpath.operators.components import connected_components
from touchpath.sources.export import export_location, read_export
from touchpath.sources.schemas import EVENT_SCHEMA, STAGING_INPUT_SCHEMA
from touchpath.sources.tables import read_table


def read_raw_events(
    spark: SparkSession, data_dir: str, schema: StructType = EVENT_SCHEMA
) -> DataFrame:
    """Read all shards of the event export."""
    return read_export(spark, export_location(spark, data_dir), schema)


def read_staging_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all shards of the event export, pruned to the fields that staging needs."""
    return read_raw_events(spark, data_dir, STAGING_INPUT_SCHEMA)


def staged_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and flatten the marketing events."""
    return staging.stage_events(read_staging_input(spark, data_dir))


def read_journeys(
    spark: SparkSession, data_dir: str, through: str = "campaign"
) -> Journeys:
    """Build cookie-level journeys with the traffic fields up to and including ``through``."""
    return Journeys.from_events(staged_events(spark, data_dir), through)


def read_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor spine with one identity per cookie."""
    return identity.visitor_spine(staged_events(spark, data_dir))


def read_crm(spark: SparkSession, data_dir: str) -> identity.CrmTables:
    """Read the form-submitted emails, CRM contacts and CRM accounts."""
    table_names = ("visitor_emails", "crm_contacts", "crm_accounts")
    return identity.CrmTables(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def stitched_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the visitor spine with linked cookies stitched into one identity per person."""
    links = stitching.identity_links(
        read_raw_events(spark, data_dir), read_table(spark, data_dir, "cookie_links")
    )
    return stitching.label_cookies(
        read_spine(spark, data_dir), connected_components(links)
    )


def stitched_journeys(
    spark: SparkSession, data_dir: str, through: str = "campaign"
) -> Journeys:
    """Build person-level journeys that span all of each person's cookies."""
    return Journeys.from_events(
        staged_events(spark, data_dir), through, stitched_identities(spark, data_dir)
    )
