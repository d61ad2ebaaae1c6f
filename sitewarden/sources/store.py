"""Keyed Parquet tables with idempotent writes, so a restarted job neither loses nor duplicates rows.

Files are never overwritten or deleted. ``append`` skips keys that already exist in the table.
Mutable (``revisable``) tables are merge-on-read, with changes stored alongside the base rows::

    fused_detections/snapshot=0/revision=0/    appended rows
    fused_detections/snapshot=0/revision=1/    rows inserted, updated or deleted by a merge
    fused_detections/snapshot=1/revision=0/    the full table after a replace

A date-partitioned table has one partition per day in each of these directories, whether it was written by a batch
job, a stream or a merge. Reads and updates limited to certain days do not touch other partitions.
"""

from __future__ import annotations

import random
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from sitewarden.functions.clock import utc_day
from sitewarden.functions.columns import all_of, named
from sitewarden.session import run_concurrently
from sitewarden.sources import folders

# A merge compacts the revisions into a new snapshot once readers have this many to scan.
REVISIONS_PER_SNAPSHOT = 200

DAY_COLUMN = "utc_day"


@dataclass(frozen=True)
class Table:
    """A table definition: directory name, schema, primary key and storage layout.

    If ``dated_by`` names a timestamp column, the table is partitioned by UTC day, and a given key must always have
    the same timestamp. Within a partition, rows are clustered by ``kept_apart_by`` into one file or adjacent files.
    This enables data skipping based on file statistics, and the file count scales with data volume, not fleet size.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    dated_by: str | None = None
    kept_apart_by: tuple[str, ...] = ()
    revisable: bool = False

    @property
    def struct(self) -> StructType:
        """The schema parsed as a ``StructType``."""
        return StructType.fromDDL(self.schema)

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimiser recognises as an empty relation."""
        return spark.createDataFrame([], self.schema).limit(0)

    def unsorted(self) -> Table:
        """Return a copy without clustering columns, for writes too small to benefit from clustering."""
        return replace(self, kept_apart_by=())

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select, reorder and cast the columns of ``rows`` to match the table schema."""
        return rows.to(self.struct)


# DataFrames to append, keyed by target table.
Writes = Mapping[Table, DataFrame]


@dataclass(frozen=True)
class Store:
    """Reads and writes the tables under one output directory. Each table supports one writing job at a time."""

    spark: SparkSession
    root: str
    step_no: int | None = None

    def step(self, step_no: int) -> Store:
        """Return a store scoped to the rows appended by one micro-batch or iteration.

        Its appends go to a subdirectory, so a retried step deduplicates only against its own previous attempt.
        """
        return replace(self, step_no=step_no)

    def is_written(self, table: Table) -> bool:
        """Return whether an append to ``table`` has completed successfully."""
        return folders.exists(self.spark, f"{self._appended(table)}/_SUCCESS")

    def read(self, table: Table, days: Column | None = None) -> DataFrame:
        """Read the current rows of ``table``, or an empty DataFrame if it was never written.

        ``days`` is an optional partition filter, such as the one returned by ``day_filter``.
        """
        base_df = self._scan(table, self._appended(table), days)
        revisions = self._revisions(table) if table.revisable else []
        if not revisions:
            return base_df
        changes_df = self._latest_changes(table, revisions, days)
        return _anti_join_on_key(base_df, changes_df, table.key).unionByName(
            table.conform(changes_df.where(~F.col("removed")))
        )

    def matching(
        self,
        table: Table,
        keys: DataFrame,
        days: Column | None = None,
        are_many: bool = False,
    ) -> DataFrame:
        """Return the current rows of ``table`` that match ``keys``, which may hold a subset of the key columns.

        Set ``are_many`` to force a shuffle join regardless of Spark's size estimate for ``keys``.
        """
        return filter_by_keys(self.read(table, days), keys, are_many)

    def append(self, table: Table, rows: DataFrame, are_new: bool = False) -> None:
        """Append the rows whose key is not stored yet, or all rows if ``are_new``. ``rows`` must have unique keys."""
        path = self._appended(table)
        if folders.exists(self.spark, f"{path}/_spark_metadata"):
            raise ValueError(
                f"{path} belongs to a stream, whose readers would not see other rows"
            )
        rows = table.conform(rows)
        if not are_new and folders.exists(self.spark, path):
            days = (
                day_filter_for_rows(rows, table.dated_by)
                if table.dated_by and self.step_no is None
                else None
            )
            rows = _anti_join_on_key(rows, self._scan(table, path, days), table.key)
        self._write(table, rows, path, partitioned=self.step_no is None)

    def append_all(self, writes: Writes) -> None:
        """Append to several tables concurrently."""
        run_concurrently(
            self.spark,
            *[partial(self.append, table, rows) for table, rows in writes.items()],
        )

    def sink(self, table: Table, rows: DataFrame) -> DataStreamWriter:
        """Return a file sink writer for a date-partitioned table. Its log commits each micro-batch exactly once."""
        with_day_df = table.conform(rows).withColumn(
            DAY_COLUMN, utc_day(table.dated_by)
        )
        return (
            with_day_df.writeStream.format("parquet")
            .partitionBy(DAY_COLUMN)
            .option("path", self._appended(table))
        )

    def merge(
        self, table: Table, rows: DataFrame, replacing: DataFrame | None = None
    ) -> None:
        """Upsert ``rows`` by key.

        Existing rows that match the keys in ``replacing`` are deleted unless their key also appears in ``rows``.
        """
        changes_df = table.conform(rows).withColumn("removed", F.lit(False))
        if replacing is not None:
            # Avoid a broadcast join: the keys of all new rows would take several times Spark's size estimate.
            deleted_df = _anti_join_on_key(
                self.matching(table, replacing, are_many=True),
                rows.hint("merge"),
                table.key,
            )
            changes_df = changes_df.unionByName(
                deleted_df.withColumn("removed", F.lit(True))
            )
        snapshot_path = self._snapshot(table)
        revision = (
            max(
                folders.list_partition_numbers(self.spark, snapshot_path, "revision"),
                default=0,
            )
            + 1
        )
        self._write(
            table.unsorted(),
            changes_df,
            f"{snapshot_path}/revision={revision}",
            partitioned=True,
        )
        if revision >= REVISIONS_PER_SNAPSHOT:
            self.replace(table, self.read(table))

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Replace the table contents with ``rows``. Readers see the previous snapshot until the write completes."""
        snapshot_no = max(self._snapshots(table), default=0) + 1
        path = f"{self.root}/{table.name}/snapshot={snapshot_no}/revision=0"
        self._write(table, table.conform(rows), path, partitioned=True)

    def _snapshots(self, table: Table) -> list[int]:
        if not table.revisable:
            raise ValueError(f"table {table.name} is append-only")
        return folders.list_partition_numbers(
            self.spark, f"{self.root}/{table.name}", "snapshot"
        )

    def _snapshot(self, table: Table) -> str:
        for snapshot_no in reversed(self._snapshots(table)):
            path = f"{self.root}/{table.name}/snapshot={snapshot_no}"
            if folders.exists(self.spark, f"{path}/revision=0/_SUCCESS"):
                return path
        return f"{self.root}/{table.name}/snapshot=0"

    def _revisions(self, table: Table) -> list[int]:
        """Return the revision numbers of the committed merges in the current snapshot."""
        return [
            n
            for n in folders.list_partition_numbers(
                self.spark, self._snapshot(table), "revision", "_SUCCESS"
            )
            if n
        ]

    def _appended(self, table: Table) -> str:
        path = (
            f"{self._snapshot(table)}/revision=0"
            if table.revisable
            else f"{self.root}/{table.name}"
        )
        return path if self.step_no is None else f"{path}/step={self.step_no}"

    def _scan(self, table: Table, path: str, days: Column | None) -> DataFrame:
        if not folders.exists(self.spark, path):
            return table.empty(self.spark)
        if not table.dated_by:
            return table.conform(
                self.spark.read.schema(table.schema)
                .option("recursiveFileLookup", True)
                .parquet(path)
            )
        df = self.spark.read.schema(f"{table.schema}, {DAY_COLUMN} date").parquet(path)
        return table.conform(df if days is None else df.where(days))

    def _latest_changes(
        self, table: Table, revisions: list[int], days: Column | None
    ) -> DataFrame:
        snapshot_path = self._snapshot(table)
        schema = f"{table.schema}, removed boolean, revision int, {DAY_COLUMN} date"
        reader = self.spark.read.schema(schema).option("basePath", snapshot_path)
        changes_df = reader.parquet(
            *[f"{snapshot_path}/revision={revision}" for revision in revisions]
        )
        changes_df = changes_df if days is None else changes_df.where(days)
        latest_revision_window = Window.partitionBy(*table.key).orderBy(
            F.desc("revision")
        )
        return changes_df.withColumn(
            "_age", F.row_number().over(latest_revision_window)
        ).where(F.col("_age") == 1)

    def _write(
        self, table: Table, rows: DataFrame, path: str, partitioned: bool
    ) -> None:
        partition_by_day = partitioned and table.dated_by is not None
        if partition_by_day:
            # Mitigate skew: range partitioning that includes the timestamp splits a high-volume camera across
            # tasks, and the rebalance hint does the same for a high-volume day.
            rows = rows.withColumn(DAY_COLUMN, utc_day(table.dated_by))
            sort_columns = [DAY_COLUMN, *table.kept_apart_by, table.dated_by]
            rows = (
                rows.repartitionByRange(*sort_columns, *table.key)
                if table.kept_apart_by
                else rows.hint("rebalance", DAY_COLUMN)
            )
            rows = rows.sortWithinPartitions(*sort_columns)
        # Use a unique attempt ID so this write does not commit partial output left by a killed one.
        attempt_id = random.SystemRandom().randrange(1, 2**31)
        writer = rows.write.option("mapreduce.job.application.attempt.id", attempt_id)
        writer.parquet(
            path, mode="append", partitionBy=DAY_COLUMN if partition_by_day else None
        )


def day_filter(first: date, last: date | None = None) -> Column:
    """Build a ``Store.read`` partition filter for one UTC day, or for ``first`` to ``last`` inclusive."""
    return F.col(DAY_COLUMN).between(first, last or first)


def day_filter_for_period(since: datetime | None, until: datetime | None) -> Column:
    """Build a ``Store.read`` partition filter for the days overlapping ``[since, until)``. Both bounds are optional."""
    lower_bound = [] if since is None else [F.col(DAY_COLUMN) >= utc_day(F.lit(since))]
    upper_bound = (
        []
        if until is None
        else [F.col(DAY_COLUMN) <= utc_day(F.lit(until - datetime.resolution))]
    )
    return all_of(lower_bound + upper_bound)


def day_filter_for_rows(rows: DataFrame, time: str) -> Column:
    """Build a ``Store.read`` partition filter for the days present in the ``time`` column of ``rows``.

    Only the distinct days are collected to the driver.
    """
    epoch_days = rows.select(F.unix_date(utc_day(time))).dropna().distinct().collect()
    days = [
        F.date_from_unix_date(F.lit(epoch_day)) for (epoch_day,) in sorted(epoch_days)
    ]
    return (
        F.col(DAY_COLUMN).between(days[0], days[-1]) & F.col(DAY_COLUMN).isin(days)
        if days
        else F.lit(False)
    )


def day_filter_from_earliest(rows: DataFrame, time: str) -> Column:
    """Build a ``Store.read`` partition filter for the day of the earliest ``time`` in ``rows`` and all later days."""
    (min_epoch_day,) = rows.agg(F.min(F.unix_date(utc_day(time)))).first()
    return F.col(DAY_COLUMN) >= F.date_from_unix_date(F.lit(min_epoch_day))


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, are_many: bool = False
) -> DataFrame:
    """Semi-join ``rows`` with ``keys`` on all columns of ``keys``. Set ``are_many`` to avoid broadcasting the keys.

    The key range is pushed down to the scan, so historical files outside that range are skipped.
    """
    keys_df = keys.hint("shuffle_hash") if are_many else keys
    return rows.where(key_range_filter(keys)).join(keys_df, keys.columns, "left_semi")


def key_range_filter(keys: DataFrame) -> Column:
    """Build a predicate that restricts each column of ``keys`` to its min/max range in ``keys``."""
    bounds = keys.agg(
        *[F.array(F.min(name), F.max(name)).alias(name) for name in keys.columns]
    ).toArrow()
    return all_of(
        F.col(name).between(*min_max) for name, min_max in bounds.to_pylist()[0].items()
    )


def _anti_join_on_key(
    rows: DataFrame, other_df: DataFrame, key: tuple[str, ...]
) -> DataFrame:
    keys_df = other_df.select(*[named(name).alias(f"_stored_{name}") for name in key])
    join_condition = [named(name).eqNullSafe(named(f"_stored_{name}")) for name in key]
    return rows.join(keys_df, join_condition, "left_anti")
