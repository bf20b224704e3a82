"""Typed access to the cinema tables.

Every table is read with a declared schema; nothing is inferred from the
data. A stored file whose column is missing or has another type is refused
before any job runs, so later jobs can rely on the types. Extra stored
columns (such as a password hash) are never selected.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Declared schema of every table, as Spark DDL.
TABLE_DDL: dict[str, str] = {
    "users": "id bigint, role_id bigint, first_name string, last_name string, email string, "
    "phone string, is_active boolean, created_at timestamp_ntz",
    "movies": "id bigint, title string, description string, duration_minutes int, language string, "
    "age_rating string, release_date date, status string, poster_url string, backdrop_url string, "
    "trailer_url string",
    "movie_genres": "movie_id bigint, genre_id bigint, genre_name string",
    "screens": "id bigint, name string, screen_type string, total_seats int, is_active boolean",
    "seats": "id bigint, screen_id bigint, row_label string, seat_number int, seat_type string, "
    "price_multiplier decimal(4,2), is_active boolean",
    "showtimes": "id bigint, movie_id bigint, screen_id bigint, show_date date, start_time string, "
    "base_price decimal(12,2), status string",
    "bookings": "id bigint, user_id bigint, showtime_id bigint, reference string, "
    "total_amount decimal(12,2), status string, created_at timestamp_ntz, cancelled_at timestamp_ntz",
    "booking_items": "id bigint, booking_id bigint, showtime_id bigint, seat_id bigint, "
    "unit_price decimal(12,2)",
    "payments": "booking_id bigint, amount decimal(12,2), method string, status string, "
    "transaction_reference string, paid_at timestamp_ntz",
    "feedback": "id bigint, user_id bigint, movie_id bigint, rating int, comment string, status string, "
    "created_at timestamp_ntz",
    "app_settings": "setting_key string, setting_value string, updated_at timestamp_ntz",
    "api_requests": "request_id bigint, ts timestamp_ntz, user_id bigint, method string, route string, "
    "body string",
}

TABLE_NAMES: list[str] = list(TABLE_DDL)


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(root: str, name: str) -> str:
    """Location of a table under a tables folder: `<root>/<name>.parquet`."""
    return os.path.join(root, f"{name}.parquet")


def check_stored_schema(spark: SparkSession, path: str, name: str) -> None:
    """Compare the stored Parquet schema with the declared one.

    Only the file footers are read. Extra stored columns are allowed.
    """
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    for field in table_schema(name).fields:
        if field.name not in stored:
            raise SchemaMismatch(f"{name}: column {field.name} is missing")
        if stored[field.name] != field.dataType:
            raise SchemaMismatch(
                f"{name}: column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )


def read_table(spark: SparkSession, root: str, name: str, check: bool = True) -> DataFrame:
    """Read one table with its declared schema, selecting only declared columns."""
    path = table_path(root, name)
    if check:
        check_stored_schema(spark, path, name)
    schema = table_schema(name)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def read_table_jdbc(spark: SparkSession, url: str, name: str, lower_id: int, upper_id: int, partitions: int,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read one table from a live relational database, split into id ranges.

    Each of `partitions` tasks reads one slice of `id` between the bounds, so
    no single connection carries the whole table. Columns are selected and
    cast to the declared schema, exactly as for Parquet.
    """
    df = spark.read.jdbc(url, name, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties or {})
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in table_schema(name).fields])


class Tables(Mapping[str, DataFrame]):
    """The cinema tables, loaded lazily by name.

    Built either from a folder (`Tables.load`) or from DataFrames the caller
    already holds (`Tables.of`), which is how tests and change jobs pass new
    table versions on.
    """

    def __init__(self, loader: Callable[[str], DataFrame], spark: SparkSession,
                 frames: Mapping[str, DataFrame] | None = None):
        self._loader = loader
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self.spark = spark

    @classmethod
    def load(cls, spark: SparkSession, root: str, check: bool = True) -> "Tables":
        return cls(lambda name: read_table(spark, root, name, check), spark)

    @classmethod
    def of(cls, spark: SparkSession, frames: Mapping[str, DataFrame]) -> "Tables":
        def missing(name: str) -> DataFrame:
            return spark.createDataFrame([], table_schema(name))

        return cls(missing, spark, frames)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if name not in TABLE_DDL:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLE_DDL:
            raise AttributeError(name)
        return self[name]

    def __iter__(self):
        return iter(TABLE_NAMES)

    def __len__(self) -> int:
        return len(TABLE_NAMES)

    def replace(self, **frames: DataFrame) -> "Tables":
        """A new Tables with some tables swapped for new versions."""
        merged = dict(self._frames)
        merged.update(frames)
        return Tables(self._loader, self.spark, merged)


def load_tables(spark: SparkSession, root: str, names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """Row count of every table, read with its declared schema.

    Fails with SchemaMismatch before counting when a declared column is
    missing or mistyped. The counts come from one union of per-table global
    counts, so each table is scanned once and only its Parquet metadata and
    row groups are touched (no column values are decoded for a count).
    """
    counts = None
    for name in names:
        df = read_table(spark, root, name).groupBy().count()
        part = df.select(F.lit(name).alias("table_name"), F.col("count").cast("bigint").alias("row_count"))
        counts = part if counts is None else counts.unionByName(part)
    return counts
