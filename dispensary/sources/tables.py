"""Typed readers for the domain tables.

A location is a folder holding one Parquet dataset per table
(``<location>/<table>.parquet``). Readers always apply the declared schema,
so Parquet pushdown and column pruning reach the scan, and a file whose
columns or types differ fails instead of being coerced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispensary.schemas import ALL_SCHEMAS, REDELIVERED_TABLES, TABLE_KEYS


class SchemaMismatch(ValueError):
    """A stored table does not have the declared columns and types."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, location: str, name: str) -> None:
    """Compare the stored column names and types with the declared ones."""
    stored = spark.read.parquet(table_path(location, name)).schema
    declared = ALL_SCHEMAS[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise SchemaMismatch(f"{name}: stored {got} but declared {want}")


def exists(spark: SparkSession, location: str, name: str) -> bool:
    """Whether a folder of raw tables holds this one."""
    try:
        return bool(spark.read.parquet(table_path(location, name)).columns)
    except AnalysisException:
        return False


def read_raw(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Every stored row of a table, with the declared schema."""
    return spark.read.schema(ALL_SCHEMAS[name]).parquet(table_path(location, name))


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """A table with repeated deliveries collapsed to one row per key.

    Only the feeds that may redeliver are de-duplicated; the other tables keep
    one row per key by construction, so no shuffle is spent on them. Operators
    that filter or project a feed should instead call ``first_delivery`` after
    doing so: a filter cannot pass below the de-duplication, so filtering first
    keeps the pushdown and shrinks the shuffle.
    """
    df = read_raw(spark, location, name)
    if name in REDELIVERED_TABLES:
        df = first_delivery(df, TABLE_KEYS[name])
    return df


UNIQUE_KEY = "dispensary.unique_key"


def mark_unique(df: DataFrame, key: str) -> DataFrame:
    """Record in the key column's metadata that ``df`` already has one row per key."""
    return df.withColumn(key, F.col(key).alias(key, metadata={UNIQUE_KEY: True}))


def spread_by(df: DataFrame, *keys: str) -> DataFrame:
    """The rows dealt by nearly unique keys over all shuffle partitions.

    Grouping by such keys reduces nothing before the shuffle, yet would hold every row of a
    file split in memory. Dealt out first, a task groups only the rows of its own partition,
    and a given number of partitions is not merged into fewer, larger ones.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def first_delivery(df: DataFrame, key: str, by: Sequence[str] = ()) -> DataFrame:
    """One row per key of a feed whose repeated deliveries are identical copies.

    Copies are equal in every column, so they also meet when the rows are dealt by the columns ``by``
    that the next step joins or groups by, which then needs no shuffle of its own.

    Tables read from a published snapshot carry a mark on the key column and
    are returned as they are, which saves the shuffle a de-duplication costs.
    """
    if df.schema[key].metadata.get(UNIQUE_KEY):
        return df
    # The rows of a task are sorted, which holds each of them once and can spill. Grouping by a key that
    # hardly repeats would build two hash tables with an entry for every row, several times as large.
    nth = F.row_number().over(Window.partitionBy(*dict.fromkeys([*by, key])).orderBy(key))
    return spread_by(df, *(by or [key])).withColumn("_nth", nth).where("_nth = 1").drop("_nth")


class Tables:
    """Lazy bundle of the domain tables at one location, as stored.

    A location is either a folder of raw tables or the root of a published
    snapshot (see ``sources.snapshot``), whose latest version is read. Feeds
    that may redeliver rows come back with their copies from raw folders;
    operators collapse them with ``first_delivery`` once they have pruned and
    filtered. A snapshot says which of its tables hold each row once. With
    a ``store_id`` every table that has a store column is restricted to that
    store, and the filter reaches the Parquet scan.
    """

    def __init__(self, spark: SparkSession, location: str, store_id=None):
        from dispensary.sources.snapshot import VersionedTables

        self.spark = spark
        self.location = location
        self.store_id = store_id
        self._cache: dict[str, DataFrame] = {}
        self._snapshot = VersionedTables(spark, location).sources()

    def __getattr__(self, name: str) -> DataFrame:
        from dispensary.sources.snapshot import read_source

        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            if self._snapshot is not None and name in self._snapshot:
                df = read_source(self.spark, name, self._snapshot[name])
                if name in REDELIVERED_TABLES and self._snapshot[name].once:
                    df = mark_unique(df, TABLE_KEYS[name])
            else:
                df = read_raw(self.spark, self.location, name)
            if self.store_id is not None and "store_id" in df.columns:
                df = df.where(F.col("store_id") == F.lit(self.store_id))
            self._cache[name] = df
        return self._cache[name]

    def raw(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.location, name)


def load_tables(spark: SparkSession, location: str, store_id=None) -> Tables:
    """The tables at ``location``; with ``store_id``, every store-scoped table holds that store only."""
    return Tables(spark, location, store_id)
