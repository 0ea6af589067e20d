"""Readers for the application's upload and user tables, over JDBC or from Parquet exports."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import (
    IntegralType,
    LongType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from docflow.schemas import TABLES
from docflow.sources.tables import table_path


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. Each table is split into ``partitions`` key ranges that are read in parallel."""

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    uploads_table: str = "documents"
    users_table: str = "users"
    partitions: int = 16

    def read(self, spark: SparkSession, table: str, key_column: str) -> DataFrame:
        """Read a table partitioned by primary key range, so that the database can use the key's index."""
        properties = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return spark.read.jdbc(
            self.url,
            table,
            predicates=build_partition_predicates(key_column, self.partitions),
            properties=properties,
        )


def build_partition_predicates(key_column: str, n_partitions: int) -> list[str]:
    """Build SQL predicates that split hexadecimal IDs evenly. Every row matches exactly one, regardless of its key."""
    bounds = sorted(
        {f"'{0x10000 * i // n_partitions:04x}'" for i in range(1, n_partitions)}
    )
    if not bounds:
        return ["1 = 1"]
    range_predicates = [
        f"{key_column} >= {low} AND {key_column} < {high}"
        for low, high in pairwise(bounds)
    ]
    return [
        f"({key_column} < {bounds[0]} OR {key_column} IS NULL)",
        *range_predicates,
        f"{key_column} >= {bounds[-1]}",
    ]


def enforce_schema(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of an input table, raising ``ValueError`` on a missing column or type mismatch.

    The projection is pushed down to the source, so undeclared columns, such as password hashes, are never read.
    Narrower integers are widened, and timestamps without a time zone are interpreted as UTC.
    """
    actual_types = {f.name.lower(): f.dataType for f in df.schema}
    columns, errors = [], []
    for expected in StructType.fromDDL(TABLES[table]):
        actual = actual_types.get(expected.name)
        column = col(expected.name)
        if isinstance(actual, TimestampNTZType) and isinstance(
            expected.dataType, TimestampType
        ):
            column = concat(column.cast("string"), lit("Z"))
        elif actual != expected.dataType and not (
            isinstance(actual, IntegralType) and expected.dataType == LongType()
        ):
            reason = (
                f"is {actual.simpleString()}, not {expected.dataType.simpleString()}"
                if actual
                else "is missing"
            )
            errors.append(f"{expected.name} {reason}")
        columns.append(column.cast(expected.dataType).alias(expected.name))
    if errors:
        raise ValueError(
            f"{table} does not have the expected schema: {'; '.join(errors)}."
        )
    return df.select(*columns)


def read_application_tables(
    spark: SparkSession, data_dir: str, database: Database | None = None
) -> tuple[DataFrame, DataFrame]:
    """Read uploads and users from ``database`` if provided, otherwise from ``data_dir``, and enforce their schemas."""
    if database:
        uploads_df = database.read(spark, database.uploads_table, "file_id")
        users_df = database.read(spark, database.users_table, "user_id")
    else:
        uploads_df = spark.read.parquet(table_path(data_dir, "uploads"))
        users_df = spark.read.parquet(table_path(data_dir, "app_users"))
    return enforce_schema(uploads_df, "uploads"), enforce_schema(users_df, "app_users")
