"""Storage layout of a published table: schema, file format and partitioning."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from touchpath.functions.times import DAY, to_micros
from touchpath.settings import DAYS_PER_PERIOD, KEY_BUCKETS, get_setting
from touchpath.sources.schemas import LONG, struct_schema
from touchpath.sources.sizes import is_small
from touchpath.sources.tables import create_literal_df

# The directory name Spark uses for a null or empty partition value.
EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# RFC 4180 CSV for interoperability, preserving whitespace, line breaks and microsecond precision.
_CSV = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
WRITE_OPTIONS = {"parquet": {}, "csv": _CSV}

# With the default nullValue, Spark would also read a quoted empty string as null.
READ_OPTIONS = {"parquet": {}, "csv": _CSV | {"nullValue": "\0null\0"}}


@dataclass(frozen=True)
class Partitioning:
    """Partition spec for a table partitioned by ``column``.

    If ``sql`` is set, the column is an integer derived from ``source`` and is not part of the table schema.
    Rows are shuffled by partition before writing, unless ``few_values`` marks the column as low-cardinality.
    """

    column: str
    source: str | None = None
    sql: str | None = None
    few_values: bool = False

    def numbers(self, df: DataFrame) -> list[int]:
        """Collect the distinct partition IDs in ``df``. The result is bounded by the table's partition count."""
        return [
            partition_id
            for (partition_id,) in df.selectExpr(self.sql).distinct().collect()
        ]

    def arranged(self, df: DataFrame) -> DataFrame:
        """Add any derived partition column and shuffle to avoid small files. Large partitions are still split."""
        df = df.withColumn(self.column, expr(self.sql).cast("long")) if self.sql else df
        if self.few_values:
            return df
        if is_small(df):
            # File creation dominates small writes, so distribute the partitions across all cores.
            return df.repartition(
                df.sparkSession.sparkContext.defaultParallelism, self.column
            )
        return df.hint("rebalance", self.column)


def by_key(spark: SparkSession, key: str) -> Partitioning:
    """Return hash partitioning on ``key``, for tables that are queried and updated by that key."""
    return Partitioning(
        "key_bucket", key, f"pmod(xxhash64({key}), {get_setting(spark, KEY_BUCKETS)})"
    )


def by_period(
    spark: SparkSession, column: str, in_micros: str = "unix_micros({})"
) -> Partitioning:
    """Return partitioning by multi-day period, for tables where updates mostly affect recent rows."""
    micros_sql = in_micros.format(column)
    period_micros = f"{to_micros(get_setting(spark, DAYS_PER_PERIOD) * DAY)}L"
    return Partitioning("period", column, f"({micros_sql}) div {period_micros}")


def partition_value(partition_dir: str) -> str:
    """Parse the partition value from a partition directory name."""
    value = unquote(partition_dir.rpartition("=")[2])
    return "" if value == EMPTY_PARTITION else value


@dataclass(frozen=True)
class Layout:
    """Metadata for reading and writing a table. With ``union_of``, it is a view over those tables and has no files."""

    schema: dict
    partitioning: Partitioning | None = None
    file_format: str = "parquet"
    union_of: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partitioning: Partitioning | None,
        file_format: str = "parquet",
    ) -> Layout:
        """Create the layout for a new table from a DataFrame's schema."""
        table_df = (
            df.drop(partitioning.column) if partitioning and partitioning.sql else df
        )
        return cls(table_df.schema.jsonValue(), partitioning, file_format)

    @classmethod
    def from_record(cls, fields: dict) -> Layout:
        """Deserialize a layout from the output of ``dataclasses.asdict``."""
        partitioning = fields["partitioning"] and Partitioning(**fields["partitioning"])
        return cls(
            fields["schema"],
            partitioning,
            fields["file_format"],
            tuple(fields["union_of"]),
        )

    @property
    def columns(self) -> dict[str, str]:
        """Data types by column name, excluding any derived partition column."""
        return {
            field.name: field.dataType.simpleString()
            for field in StructType.fromJson(self.schema)
        }

    @property
    def is_numbered(self) -> bool:
        """Whether the table is partitioned by a derived integer column."""
        return bool(self.partitioning and self.partitioning.sql)

    def write(self, df: DataFrame, location: str) -> None:
        """Write a DataFrame to a new directory."""
        if self.partitioning:
            writer = self.partitioning.arranged(df).write.partitionBy(
                self.partitioning.column
            )
        else:
            writer = df.write
        writer.save(location, self.file_format, **WRITE_OPTIONS[self.file_format])

    def scan(
        self, spark: SparkSession, location: str, subdirs: Sequence[str] = ("",)
    ) -> DataFrame:
        """Read the table, or only the partitions in ``subdirs``, including the partition column."""
        schema = StructType.fromJson(self.schema)
        schema = (
            struct_schema(schema, **{self.partitioning.column: LONG})
            if self.is_numbered
            else schema
        )
        if not subdirs:
            return create_literal_df(spark, [], schema)
        options = READ_OPTIONS[self.file_format] | {"basePath": location}
        return spark.read.load(
            [f"{location}/{subdir}" for subdir in subdirs],
            self.file_format,
            schema,
            **options,
        )
