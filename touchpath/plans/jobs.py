"""Jobs that build all models from the event export in a data directory."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr, lit

from touchpath import example_dates
from touchpath.plans import build, catalog
from touchpath.plans.parallel import run_in_parallel
from touchpath.quality.assertions import find_failing_values
from touchpath.sinks.warehouse import Warehouse
from touchpath.sources.export import export_location
from touchpath.sources.tables import create_literal_df


def _build(warehouse: Warehouse, data_dir: str, **options) -> Warehouse:
    build.begin_build(warehouse, export_location(warehouse.spark, data_dir), **options)
    build.finish_build(warehouse)
    return warehouse


def full_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    crm_dir: str | None = None,
    links_dir: str | None = None,
    untrusted_links: Sequence[str] = (),
    incremental: bool = False,
    skip_downstream_of_failures: bool = False,
) -> DataFrame:
    """Build, publish and test all thirteen models, and report row counts and failed tests per model.

    Each layer is written to its own directory under ``target``, overwriting the previous run's tables. Test
    failures are non-blocking by default. The people and account models are empty unless ``crm_dir`` points to
    the CRM tables. Cookies are stitched if ``links_dir`` points to their identity links. Set ``incremental``
    to allow later incremental updates.
    """
    warehouse = _build(
        Warehouse(spark, target),
        data_dir,
        crm_dir=crm_dir,
        links_dir=links_dir,
        untrusted_links=untrusted_links,
        incremental=incremental,
        skip_downstream_of_failures=skip_downstream_of_failures,
    )
    return build.report(warehouse)


def stitched_build(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    untrusted_links: Sequence[str] = ("shared_link",),
) -> DataFrame:
    """Build all models with identity stitching and CRM data, so attribution and both marts are person-level.

    Shared links are excluded from stitching by default, as they do not reliably identify who opened them.
    The report adds each model's distinct ``identities``; for the channel mart, these are its converters
    under linear attribution.
    """
    root = Warehouse(spark, target).root
    report = full_build(
        spark,
        data_dir,
        root,
        crm_dir=data_dir,
        links_dir=data_dir,
        untrusted_links=untrusted_links,
    )
    warehouse = Warehouse(spark, root)
    count_exprs = {
        model: f"count(distinct {column})"
        for model in catalog.MODELS
        for column in ("customer", "anon_id")
        if column in warehouse.layout(model.table).columns
    }
    identities = build.aggregate_models(
        warehouse,
        count_exprs | {catalog.CHANNEL_MART: "nvl(sum(linear_unique_converters), 0)"},
    )
    rows = [
        (*row, identities.get(catalog.model_named(row.model)))
        for row in report.collect()
    ]
    return create_literal_df(
        spark, rows, report.withColumn("identities", expr("bigint(null)")).schema
    )


def publish_catalog(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    cutoff: datetime | None = example_dates.CUTOFF,
) -> DataFrame:
    """Build all models, register them in the catalog as ``layer.model``, and profile the registered columns.

    With a ``cutoff``, the tables are first built and registered from rows loaded before it, then rebuilt from
    all rows under the same names. Later warehouse changes keep the catalog entries in sync.
    """
    warehouse = Warehouse(spark, target)
    for loaded_before in dict.fromkeys([cutoff, None]):
        _build(warehouse, data_dir, loaded_before=loaded_before).register(
            [model.table for model in catalog.MODELS]
        )

    def profile_columns(model: catalog.Model) -> list[tuple]:
        df = spark.table(model.table)
        total, *non_null_counts = df.select(count("*"), *map(count, df.columns)).first()
        return [
            (model.layer, model.name, *column, total, total - n)
            for column, n in zip(df.dtypes, non_null_counts)
        ]

    profiles = run_in_parallel(
        spark, [partial(profile_columns, model) for model in catalog.MODELS]
    )
    schema = "layer string, model string, column_name string, data_type string, row_count long, null_count long"
    return create_literal_df(
        spark, [row for profile in profiles for row in profile], schema
    )


def build_selected_models(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    with_inputs: Sequence[str] = (catalog.LAST_TOUCH.name,),
    without_inputs: Sequence[str] = (catalog.USER_MART.name,),
    cutoff: datetime | None = example_dates.CUTOFF,
) -> DataFrame:
    """Rebuild only the selected models, avoiding the cost of a full build, and return the last one.

    Models in ``with_inputs`` are rebuilt with their upstream dependencies, then those in ``without_inputs``
    from their published inputs. Other tables are unchanged. If the warehouse has no build yet, an initial one
    runs on the rows loaded before ``cutoff``. Test failures are logged and stored with the build results.
    """
    warehouse = Warehouse(spark, target)
    source = export_location(spark, data_dir)
    if build.BUILD_METADATA_KEY not in warehouse.notes:
        build.begin_build(warehouse, source, loaded_before=cutoff)
    build.finish_build(warehouse)
    build.rebuild(warehouse, with_inputs, with_inputs=True, source=source)
    build.rebuild(warehouse, without_inputs)
    return warehouse.read(
        catalog.model_named([*with_inputs, *without_inputs][-1]).table
    )


def data_tests(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the models and report the failure count of each declared data test.

    The tests validate downstream join keys. The result has one row per model, column and test, and a
    failing test does not stop the others.
    """
    return build.data_test_results(_build(Warehouse(spark, target), data_dir))


def data_test_failures(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the models and list every value that fails a data test, to trace failures to their rows.

    The result has one row per test and value, with its occurrence count. Use ``Model.offending_rows`` to
    get the full rows.
    """
    warehouse = _build(Warehouse(spark, target), data_dir)
    failure_dfs = [
        find_failing_values(warehouse.read(model.table), model.tests).select(
            lit(model.name).alias("model"), "*"
        )
        for model in catalog.MODELS
        if model.tests
    ]
    return reduce(DataFrame.unionByName, failure_dfs)
