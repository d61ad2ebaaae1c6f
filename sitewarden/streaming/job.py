"""Shared streaming infrastructure: a file source, exactly-once micro-batches, and state kept between them.

A feed is a directory that receives Parquet files in *chunks*. Each chunk covers a later range of the feed's
timestamp column than the previous one; rows within a chunk may be in any order.

Most jobs depend on row order per camera or site. A stateful operator would sort each key in a single task,
regardless of skew. Instead, these jobs persist the few earlier rows that are still needed and prepend them
to the next micro-batch. The batch operators, which distribute a hot key across many tasks, then produce the
same result as they would over the full log.

Ordering is tracked per node. Each node has a *watermark* (the ``frontier`` column): the latest timestamp it has
delivered. A row older than its node's watermark is out of order and is quarantined, so a bad clock does not affect
other nodes. For jobs that align a site's cameras, the site watermark is the minimum of the camera watermarks. An idle
node would block results, so when ``max_lag`` is set, no watermark trails the fleet's median timestamp by more than that.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from sitewarden.functions.clock import max_timestamp, timedelta_to_micros, min_timestamp
from sitewarden.functions.columns import NODE_KEYS, holds
from sitewarden.session import ObservedMetrics, configure, run_concurrently
from sitewarden.sources import folders, outputs
from sitewarden.sources.inputs import Inputs
from sitewarden.sources.store import Store, Table, Writes

# With fewer nodes than this, a single bad clock could determine the median.
MIN_CLOCKS = 3


@dataclass(frozen=True)
class MicroBatch:
    """Context for one micro-batch. Writes are idempotent: a retry adds only what the first attempt did not."""

    store: Store
    state_dir: str
    number: int
    frontiers: Table
    is_repeat: bool
    is_last: bool = False
    # Fleet-wide lower bound on every watermark, in epoch microseconds.
    fleet_us: int | None = None

    def with_frontier(self, df: DataFrame, cameras: Sequence[str] = ()) -> DataFrame:
        """Add each node's watermark as ``frontier``. No earlier rows are expected from that node.

        If ``cameras`` is given, use the minimum watermark of those cameras at the row's site.
        """
        if self.is_last:
            return df.withColumn("frontier", max_timestamp())
        watermarks = self._state(self.number).read(self.frontiers)
        if cameras:
            site_watermark = F.when(
                F.count("*") == len(cameras), F.min("frontier")
            ).alias("frontier")
            watermarks = (
                watermarks.where(F.col("device_id").isin(*cameras))
                .groupBy("site_id")
                .agg(site_watermark)
            )
            watermarks = watermarks.hint("rebalance")
        joined = df.join(watermarks, watermarks.drop("frontier").columns, "left")
        return joined.withColumn(
            "frontier",
            _clamp_timestamp(F.coalesce("frontier", min_timestamp()), self.fleet_us),
        )

    def carried(self, table: Table) -> DataFrame:
        """Read a state table as written by the previous micro-batch."""
        return self._state(self.number - 1).read(table)

    def write(self, results: Writes, carry: Writes | None = None) -> None:
        """Append ``results`` to the output tables and save ``carry`` as state for the next micro-batch, if any."""
        writes = [partial(self._append, table, df) for table, df in results.items()]
        if carry and not self.is_last:
            writes.append(partial(self._state(self.number).append_all, carry))
        run_concurrently(self.store.spark, *writes)

    def _append(self, table: Table, df: DataFrame) -> None:
        """Append rows. Date-partitioned tables are written directly and checked for existing rows only on retry."""
        if table.dated_by:
            self.store.append(table.unsorted(), df, are_new=not self.is_repeat)
        else:
            self.store.step(self.number).append(table, df)

    def _state(self, batch_id: int) -> Store:
        return Store(self.store.spark, f"{self.state_dir}/step={batch_id}")


class SideInput:
    """Cache an expensive transformation of a full table, recomputing it only when the table's files change."""

    def __init__(
        self, inputs: Inputs, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._read = partial(inputs.read, table)
        self._derive = transform
        self._files: frozenset[str] | None = None
        self._derived: DataFrame | None = None

    def current(self) -> DataFrame:
        """Return the transformed DataFrame for the table's current files."""
        df = self._read()
        files = frozenset(df.inputFiles())
        if files != self._files:
            self._derived, self._files = self._derive(df), files
        return self._derived


@dataclass(frozen=True)
class RunningJob:
    """Handle to the streaming queries of a started job."""

    queries: Sequence[StreamingQuery]

    def wait(self) -> None:
        """Block until all queries terminate. If one fails, stop the others and raise its error."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                pass
        finally:
            self.stop()

    def drain(self) -> None:
        """Block until all available input has been processed."""
        for query in self.queries:
            query.processAllAvailable()

    def stop(self) -> None:
        """Stop all queries."""
        for query in self.queries:
            query.stop()


class FeedJob(ABC):
    """Base class for jobs on a live feed. Resumes from its checkpoint when restarted on the same directories."""

    source: ClassVar[Table]
    clock: ClassVar[str] = "arrival_ts"

    def __init__(self, spark: SparkSession, feed_dir: str, output_dir: str) -> None:
        self.spark = configure(spark)
        self.feed_dir = feed_dir
        self.store = Store(spark, output_dir)
        self._work_dir = f"{output_dir}/streams/{type(self).__name__}"
        self._max_lag: timedelta | None = None

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self,
        interval: str | None = "30 seconds",
        max_files: int | None = None,
        max_lag: timedelta | None = None,
    ) -> RunningJob:
        """Start the queries, polling for new files every ``interval``, or only once if it is None.

        ``max_files`` limits the micro-batch size. Use it only if each file in the feed is a complete chunk.
        ``max_lag`` is how far a node may lag behind the fleet median; unbounded by default.
        """
        self._max_lag = max_lag
        if self._is_finished():
            raise ValueError(f"the stream into {self.store.root} has been finished")
        reader = self.spark.readStream.schema(self.source.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writers = self.writers(reader.parquet(self.feed_dir)).items()
        return RunningJob(
            [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self._work_dir}/{name}"
                )
                for name, writer in writers
            ]
        )

    def catch_up(self, max_lag: timedelta | None = None) -> None:
        """Process all available input, then stop."""
        self.start(interval=None, max_lag=max_lag).wait()

    def finish(self) -> Store:
        """Process the remaining input and mark the stream as finished."""
        if not self._is_finished():
            self.catch_up()
            folders.create(self.spark, f"{self._work_dir}/finished")
        return self.store

    def _is_finished(self) -> bool:
        return folders.exists(self.spark, f"{self._work_dir}/finished")


class StreamJob(FeedJob):
    """Base class for jobs that run batch operators on each micro-batch."""

    # Key columns within which rows must arrive in order. Empty if the job needs no ordering or tracks it itself.
    ordered_by: ClassVar[tuple[str, ...]] = NODE_KEYS
    # Whether results are buffered until later arrivals confirm they are final.
    holds_back: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, feed_dir: str, output_dir: str) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.checkpoint_dir = f"{self._work_dir}/checkpoint"
        self._state_folders = folders.ManagedFolders(spark)
        key_ddl = "".join(f"{name} string, " for name in self.ordered_by)
        self._frontiers = Table(
            "frontiers", f"{key_ddl}frontier timestamp", self.ordered_by
        )

    @abstractmethod
    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        """Process one micro-batch and write its outputs."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"checkpoint": stream_df.writeStream.foreachBatch(self._run_step)}

    def finish(self) -> Store:
        """Process the remaining input, mark the stream as finished, and flush any buffered results."""
        is_retry = self._is_finished()
        super().finish()
        batch_ids = folders.list_partition_numbers(self.spark, self._work_dir, "step")
        if self.holds_back and batch_ids:
            final_batch = MicroBatch(
                self.store,
                self._work_dir,
                batch_ids[-1] + 1,
                self._frontiers,
                is_retry,
                is_last=True,
            )
            self.process(self.source.empty(self.spark), final_batch)
        return self.store

    def _run_step(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{self._work_dir}/step={batch_id}"
        micro_batch = MicroBatch(
            self.store,
            self._work_dir,
            batch_id,
            self._frontiers,
            is_repeat=folders.exists(self.spark, batch_dir),
        )
        self._state_folders.make(batch_dir)
        if self.ordered_by:
            batch_df, micro_batch = self._in_order(batch_df, micro_batch)
        self.process(batch_df, micro_batch)
        # Retain the previous state too: until Spark commits this micro-batch, it may be retried from that state.
        self._state_folders.keep_only_latest(2)

    def _in_order(
        self, batch_df: DataFrame, micro_batch: MicroBatch
    ) -> tuple[DataFrame, MicroBatch]:
        """Advance the watermarks, reading only keys and timestamps, and quarantine out-of-order rows."""
        keys = list(self.ordered_by)
        prev_watermarks = micro_batch.carried(self._frontiers)
        fleet_watermarks = folders.list_partition_numbers(
            self.spark, f"{self._work_dir}/step={micro_batch.number - 1}", "fleet"
        )
        effective_watermark = _clamp_timestamp(
            F.col("frontier"), max(fleet_watermarks, default=None)
        )
        watermarks = (
            prev_watermarks.unionByName(
                batch_df.select(*keys, self.clock), allowMissingColumns=True
            )
            .groupBy(*keys)
            .agg(
                F.greatest(F.max(self.clock), F.max("frontier")).alias("frontier"),
                F.unix_micros(F.max(self.clock)).alias("latest_us"),
                (F.min(self.clock) < F.max(effective_watermark)).alias(
                    "has_fallen_behind"
                ),
            )
        )
        metrics = ObservedMetrics(
            n_behind=F.count_if("has_fallen_behind"),
            n_clocks=F.count("latest_us"),
            # Negate to get the upper median when the count is even.
            median_us=-F.percentile_approx(-F.col("latest_us"), 0.5),
        )
        micro_batch.write({}, carry={self._frontiers: metrics.of(watermarks)})
        if self._max_lag is not None and (metrics["n_clocks"] or 0) >= MIN_CLOCKS:
            fleet_watermarks.append(
                metrics["median_us"] - timedelta_to_micros(self._max_lag)
            )
        if fleet_watermarks:
            micro_batch = replace(micro_batch, fleet_us=max(fleet_watermarks))
            folders.create(
                self.spark,
                f"{self._work_dir}/step={micro_batch.number}/fleet={micro_batch.fleet_us}",
            )
        if not metrics["n_behind"]:
            return batch_df, micro_batch
        joined = batch_df.join(prev_watermarks, keys, "left")
        is_out_of_order = holds(F.col(self.clock) < effective_watermark)
        micro_batch.write(
            {
                outputs.out_of_order_table(self.source): joined.where(
                    is_out_of_order
                ).dropDuplicates(list(self.source.key))
            }
        )
        return joined.where(~is_out_of_order).select(*batch_df.columns), micro_batch


def _clamp_timestamp(ts: Column, min_us: int | None) -> Column:
    return ts if min_us is None else F.greatest(ts, F.timestamp_micros(F.lit(min_us)))
