"""Versioned table snapshots published by a manifest written last.

Parquet tables cannot be updated in place, so every change is written as a
new version: rewritten tables get new files, appended facts add files next to
the old ones, changed rows are written on their own and take the place of those with
the same key when the table is read, and untouched tables keep pointing at their previous files. A
version becomes visible only when its manifest (one small file per version)
lands, after all of its data. Readers resolve the newest manifest, so they see
either the previous snapshot or the whole new one, never a mix.

A store that gains a version every few seconds would soon have thousands of small
folders. So every eighth version merges the folders of the last eight, every 64th those
of the last 64, and so on: a row is copied only a few times, and a table has few
folders however many versions there are. Each manifest also names the folders with the rows that its
version added, so that a stream can follow a table from version to version.

A stopped run leaves data without a manifest; the next run takes the same
version number, overwrites that data and publishes it, so a rerun gives the
same snapshot. One writer per root is assumed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from dispensary.schemas import ALL_SCHEMAS, TABLE_KEYS
from dispensary.sources.tables import mark_unique, table_path

MANIFEST_DIR = "_manifests"
MANIFEST = ("version long, table_name string, paths array<string>, once boolean, changes array<string>, "
            "added array<string>")
MERGE_EVERY = 8
VERSION, GONE = "_version", "_gone"


class Source(NamedTuple):
    """Where a table's rows lie, and whether each of them is there once only.

    ``changes`` are folders of rows that replace or delete those of the same key in ``paths``;
    ``added`` are the folders with the rows that came new with this version.
    """

    paths: list[str]
    once: bool = False
    changes: list[str] = []
    added: list[str] = []


def read_source(spark: SparkSession, name: str, source: Source) -> DataFrame:
    """A table's current rows: the last change of each changed key, and every other row as it was."""
    declared = ALL_SCHEMAS.get(name)
    rows = (spark.read.schema(declared) if declared else spark.read).parquet(*source.paths)
    if not source.changes:
        return rows
    key, latest = TABLE_KEYS[name], latest_changes(spark, name, source.changes)
    return rows.join(latest.select(key), key, "left_anti").select(rows.columns) \
        .unionByName(latest.where(~F.col(GONE)).select(rows.columns))


def latest_changes(spark: SparkSession, name: str, folders: list[str]) -> DataFrame:
    """The last of the changes to each key, with the version it came in and whether it deletes the row."""
    changes = spark.read.schema(StructType([*ALL_SCHEMAS[name].fields, StructField(VERSION, LongType()),
                                            StructField(GONE, BooleanType())])).parquet(*folders)
    key = TABLE_KEYS[name]
    others = [c for c in changes.columns if c != key]
    return changes.groupBy(key).agg(F.max_by(F.struct(*others), VERSION).alias("last")).select(key, "last.*")


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for durable intermediate data (``spark.checkpoint.dir``)."""
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")


def job_root(spark: SparkSession, job: str, location: str | None = None) -> str:
    """Default output folder of a job under the shared root, one per input location."""
    if location is None:
        return f"{shared_root(spark)}/dispensary/{job}"
    key = hashlib.sha1(location.rstrip("/").encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/dispensary/{job}/{key}"


def checkpoint_cut(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and cut its lineage.

    Reliable checkpoints survive the loss of an executor, unlike cached or
    locally checkpointed data.
    """
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd")
    return df.checkpoint(eager=True)


class VersionedTables:
    """A root folder of table versions and their manifests."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _versions(self) -> list[int]:
        """Published version numbers, from the manifest folder listing alone (no file is read)."""
        try:
            files = self.spark.read.schema(MANIFEST).json(f"{self.root}/{MANIFEST_DIR}").inputFiles()
        except AnalysisException:
            return []
        found = set()
        for path in files:
            for part in path.split("/"):
                if part.startswith("v=") and part[2:].isdigit():
                    found.add(int(part[2:]))
        return sorted(found)

    def _manifest(self, version: int | None) -> tuple[int | None, dict[str, Source]]:
        """(version, tables) of a published version, the latest by default.

        Only the wanted version's manifest file is read.
        """
        if version is None:
            versions = self._versions()
            if not versions:
                return None, {}
            version = versions[-1]
        try:
            m = self.spark.read.schema(MANIFEST) \
                .json(f"{self.root}/{MANIFEST_DIR}/v={version:08d}")
        except AnalysisException:
            return None, {}
        return version, {r["table_name"]: Source(list(r["paths"]), bool(r["once"]), list(r["changes"] or ()),
                                                 list(r["added"] or ())) for r in m.collect()}

    def sources(self, version: int | None = None) -> dict[str, Source] | None:
        """The tables of a published version (the latest by default); None where none is published."""
        found, tables = self._manifest(version)
        return None if found is None else tables

    def latest_version(self) -> int | None:
        return self._manifest(None)[0]

    def names(self) -> set[str]:
        """The tables of the latest version."""
        return set(self._manifest(None)[1])

    def read(self, name: str, version: int | None = None) -> DataFrame:
        source = self._manifest(version)[1].get(name)
        if source is None:
            raise KeyError(f"{name} is not published under {self.root}")
        return read_source(self.spark, name, source)

    def publish(self, rewritten: dict[str, DataFrame | Callable[[Callable[[str], DataFrame]], DataFrame]] | None = None,
                appended: dict[str, DataFrame] | None = None,
                base: dict[str, Source] | None = None, version: int | None = None,
                once: Iterable[str] = (), changed: dict[str, DataFrame] | None = None) -> int:
        """Write a new version and publish it; returns the version number.

        ``rewritten`` tables replace their previous files; one given as a function is worked out from
        those written before it, which the function reads by name. ``appended`` ones
        add files to them, and ``changed`` ones give new rows, or new contents of rows with the
        same key (rows whose column ``_gone`` is true are deleted); other tables of ``base``
        (default: the latest version) carry over unchanged. ``once`` names rewritten tables that hold
        each row once; others are what they were. A stream passes its micro-batch id as
        ``version`` so that a replayed batch can see it was already published.
        """
        latest, before = self._manifest(None)
        if version is None:
            version = 1 if latest is None else latest + 1
        current = {name: source._replace(added=[]) for name, source in before.items()}
        for name, source in (base or {}).items():
            known = before[name].paths if name in before else []
            current[name] = source._replace(added=[p for p in source.paths if p not in known])
        data = f"{self.root}/data/v={version:08d}"

        def written(name: str) -> DataFrame:
            rows = read_source(self.spark, name, current[name])
            return mark_unique(rows, TABLE_KEYS[name]) if name in once else rows

        for name, df in (rewritten or {}).items():
            path = f"{data}/{name}"
            df = df(written) if callable(df) else df
            df.write.mode("overwrite").parquet(path)
            current[name] = Source([path], name in once or (name in current and current[name].once),
                                   added=[] if name in current else [path])
        for name, df in (appended or {}).items():
            path = f"{data}/{name}"
            df.write.mode("overwrite").parquet(path)
            was = current.get(name, Source([], True))
            current[name] = was._replace(paths=self._merged(name, [*was.paths, path], version, 1),
                                         added=[*was.added, path])
        for name, df in (changed or {}).items():
            path = f"{data}/{name}-changes"
            gone = F.col(GONE) if GONE in df.columns else F.lit(False)
            df.select(*ALL_SCHEMAS[name].names, F.lit(version).cast("long").alias(VERSION), gone.alias(GONE)) \
                .write.mode("overwrite").parquet(path)
            was = current[name]
            current[name] = was._replace(changes=self._merged(name, [*was.changes, path], version, 0))
        manifest = self.spark.createDataFrame(
            [(version, name, *source) for name, source in sorted(current.items())], MANIFEST)
        manifest.coalesce(1).write.mode("overwrite").json(
            f"{self.root}/{MANIFEST_DIR}/v={version:08d}")
        return version

    def _merged(self, name: str, folders: list[str], version: int, stay: int) -> list[str]:
        """The folders with the most recent ones merged where this version is due to; the first ``stay`` are left alone."""
        span = 1
        while version % (span * MERGE_EVERY) == 0:
            span *= MERGE_EVERY
        recent = {f"{self.root}/data/v={v:08d}" for v in range(max(1, version - span + 1), version + 1)}
        old = [p for i, p in enumerate(folders) if i < stay or p.rsplit("/", 1)[0] not in recent]
        new = [p for p in folders if p not in old]
        if len(new) < 2:
            return folders
        path = f"{self.root}/data/v={version:08d}/{name}-{'merged' if stay else 'merged-changes'}"
        rows = self.spark.read.parquet(*new) if stay else latest_changes(self.spark, name, new)
        rows.write.mode("overwrite").parquet(path)
        return [*old, path]

    def new_rows(self, name: str, versions: DataFrame) -> DataFrame:
        """The rows that came new to a table with some versions, given as rows of the manifests."""
        found = versions.where(F.col("table_name") == name).select("version", "added").collect()
        folders = [path for r in sorted(found) for path in r["added"] or ()]
        reader = self.spark.read.schema(ALL_SCHEMAS[name])
        return reader.parquet(*folders) if folders else self.spark.createDataFrame([], ALL_SCHEMAS[name])

    def manifests(self) -> DataFrame:
        """What every version published so far consists of."""
        return self.spark.read.schema(MANIFEST).json(f"{self.root}/{MANIFEST_DIR}")

    def follow(self, most_versions: int | None = None) -> DataFrame:
        """The manifests as a stream, each version's as it is published."""
        reader = self.spark.readStream.schema(MANIFEST)
        if most_versions:
            reader = reader.option("maxFilesPerTrigger", most_versions)
        return reader.json(f"{self.root}/{MANIFEST_DIR}")


def input_sources(spark: SparkSession, location: str, names) -> dict[str, Source]:
    """Where the tables of an input location lie: a snapshot's own files, or the location's folders."""
    published = VersionedTables(spark, location).sources() or {}
    return {name: published.get(name) or Source([table_path(location, name)]) for name in names}
