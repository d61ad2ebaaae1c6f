"""Streaming jobs that compute labels, counts, statuses and alarms from a live detection feed."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from sitewarden.functions.clock import timedelta_to_micros, add_duration, time_bucket
from sitewarden.functions.columns import NODE_KEYS, named
from sitewarden.functions.conditions import PERSON_LABEL, has_type
from sitewarden.operators import alarms, fusion, labels
from sitewarden.operators.arrivals import MAX_DELAY, is_late
from sitewarden.rules import (
    DEFAULT_ANCHOR,
    DEFAULT_TOLERANCE,
    load_local_rules,
    load_site_rules,
)
from sitewarden.session import ObservedMetrics, materialize
from sitewarden.sources import outputs
from sitewarden.sources.inputs import DETECTIONS
from sitewarden.sources.store import Table, day_filter_for_rows, key_range_filter
from sitewarden.streaming import tails
from sitewarden.streaming.job import MicroBatch, StreamJob

_MINUTE = timedelta(minutes=1)
_LEDGER_COLUMNS = "seq bigint, arrival_ts timestamp, step_no int"

# Broadcast the cutoffs of up to this many cameras (about 50 MB) to avoid shuffling the detections.
MAX_BROADCAST_CAMERAS = 500_000


class _DeduplicatedLabelStream(StreamJob):
    """Base class for jobs that label each detection once, even if duplicates arrive late or out of order.

    A ledger table records the IDs seen so far. Duplicates share an arrival time, so a micro-batch reads only the
    ledger files that cover its own arrival time range.
    """

    source = DETECTIONS
    ordered_by = ()

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        local_rules_file: str | None = None,
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.rules = load_local_rules(local_rules_file)
        self._ledger = Table(
            f"ledgers/{type(self).__name__}",
            _LEDGER_COLUMNS,
            ("seq",),
            dated_by="arrival_ts",
        )

    def unseen(self, df: DataFrame, micro_batch: MicroBatch) -> DataFrame:
        """Deduplicate ``df`` within and across micro-batches, then materialize, record and return the new rows."""
        seen_ids = self.store.read(self._ledger, day_filter_for_rows(df, "arrival_ts"))
        seen_ids = seen_ids.where(key_range_filter(df.select("arrival_ts")))
        new_rows = df.dropDuplicates(["seq"]).join(
            seen_ids.where(F.col("step_no") < micro_batch.number), "seq", "left_anti"
        )
        new_rows = materialize(new_rows)
        micro_batch.write(
            {self._ledger: new_rows.withColumn("step_no", F.lit(micro_batch.number))}
        )
        return new_rows


class LabelStream(_DeduplicatedLabelStream):
    """Append each detection exactly once to the raw and labelled tables."""

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        raw = self.unseen(labels.flatten_boxes(batch_df), micro_batch)
        micro_batch.write(
            {
                outputs.RAW_DETECTIONS: raw,
                outputs.labelled_table(self.rules): labels.apply_rules(raw, self.rules),
            }
        )


class LabelCountStream(_DeduplicatedLabelStream):
    """Maintain per-minute counts of people and rule hits for each camera, including arbitrarily late detections.

    Totals are upserted into the count table because in streaming state no window could ever be evicted.
    """

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        minute = F.timestamp_micros(
            time_bucket("ts", _MINUTE) * timedelta_to_micros(_MINUTE)
        ).alias("minute_ts")
        count_exprs = (
            F.lit(1).alias("n_detections"),
            has_type(PERSON_LABEL).cast("int").alias("n_people"),
        )
        passthrough_cols = ("seq", "arrival_ts", *NODE_KEYS, minute, *count_exprs)
        labelled = self.unseen(
            labels.apply_rules(
                labels.flatten_boxes(batch_df), self.rules, passthrough_cols
            ),
            micro_batch,
        )
        table = outputs.label_counts_table(self.rules)
        count_cols = ["n_detections", "n_people", *(rule.column for rule in self.rules)]
        sum_exprs = [F.sum(named(name)).alias(name) for name in count_cols]
        increments = materialize(labelled.groupBy(*table.key).agg(*sum_exprs))
        totals = (
            self.store.matching(
                table,
                increments.select(*table.key),
                day_filter_for_rows(increments, "minute_ts"),
            )
            .unionByName(increments.withColumn("last_step", F.lit(-1)))
            .groupBy(*table.key)
            .agg(*sum_exprs, F.max("last_step").alias("last_step"))
        )
        # Skip minutes already merged by an earlier attempt at this micro-batch to avoid double counting.
        updates = totals.where(F.col("last_step") < micro_batch.number)
        self.store.merge(
            table, updates.withColumn("last_step", F.lit(micro_batch.number))
        )


class SiteStatusStream(StreamJob):
    """Fuse each site's cameras, appending a status once no on-time detection can change it.

    Detections that arrive more than ``max_delay`` late are written to a side table instead.
    """

    source = DETECTIONS
    holds_back = True

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        local_rules_file: str | None = None,
        global_rules_file: str | None = None,
        anchor: str = DEFAULT_ANCHOR,
        tolerance: timedelta = DEFAULT_TOLERANCE,
        max_delay: timedelta = MAX_DELAY,
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.rules = load_site_rules(
            local_rules_file, global_rules_file, anchor, tolerance
        )
        self.max_delay = max_delay
        labelled_table = outputs.labelled_table(self.rules.local_rules)
        self.held_back = Table(
            "unfused_detections", labelled_table.schema, labelled_table.key
        )

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        rules = self.rules
        is_late_row = is_late(self.max_delay)
        filtered = batch_df.where(is_late_row | F.col("device_id").isin(*rules.devices))
        flattened = labels.flatten_boxes(
            filtered.withColumn(
                "late_row", F.when(is_late_row, F.struct(*batch_df.columns))
            )
        )
        labelled = labels.apply_rules(
            flattened, rules.local_rules, (*labels.DETECTION_KEY, "late_row")
        )
        metrics = ObservedMetrics(n_rows=F.count("*"), n_late=F.count("late_row"))
        combined = (
            micro_batch.carried(self.held_back)
            .unionByName(labelled, allowMissingColumns=True)
            .distinct()
        )
        combined = materialize(
            metrics.of(micro_batch.with_frontier(combined, rules.devices))
        )
        on_time_rows = combined.where(F.isnull("late_row")).drop("late_row")
        cutoff = add_duration("frontier", -self.max_delay)
        statuses, pending = fusion.fuse_finalized(
            on_time_rows, metrics["n_rows"], cutoff, rules
        )
        late_rows = combined.where(F.col("late_row").isNotNull()).select("late_row.*")
        late_writes = {outputs.LATE_DETECTIONS: late_rows} if metrics["n_late"] else {}
        micro_batch.write(
            {outputs.status_table(rules): statuses, **late_writes},
            carry={self.held_back: pending},
        )


class AlarmStream(StreamJob):
    """Raise and clear each camera's alarm. A tick is finalized once no on-time detection can be added to it.

    Spark's state store holds each camera's recent ticks and emits them to micro-batches that involve that camera. The
    detections themselves bypass the state store. Those that arrive more than ``max_delay`` late are written to a side
    table, and those delivered after their timestamp has been finalized are quarantined.
    """

    source = DETECTIONS
    ordered_by = ()
    holds_back = True

    def __init__(
        self,
        spark: SparkSession,
        feed_dir: str,
        output_dir: str,
        hold: int = alarms.DEFAULT_HOLD_TICKS,
        max_delay: timedelta = MAX_DELAY,
    ) -> None:
        super().__init__(spark, feed_dir, output_dir)
        self.hold = hold
        self.max_delay = max_delay

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        prev_tails = tails.get_previous_tails(
            stream_df, self.hold + 1, self.max_delay, self._max_lag
        )
        return super().writers(
            stream_df.unionByName(prev_tails, allowMissingColumns=True)
        )

    def process(self, batch_df: DataFrame, micro_batch: MicroBatch) -> None:
        if micro_batch.is_last:
            batch_df = batch_df.unionByName(
                tails.read_final_tails(self.spark, self.checkpoint_dir),
                allowMissingColumns=True,
            )
        is_late_row = is_late(self.max_delay)
        metrics = ObservedMetrics(
            n_rows=F.count("*"),
            n_late=F.count_if(is_late_row),
            n_cameras=F.count("cut_us"),
        )
        batch_df = materialize(metrics.of(batch_df))
        # AQE is disabled in a stateful stream's session, so skewed cameras are not split and every task writes a file
        # per date partition. A union uses the session of its left side, so this moves the batch to the main session.
        batch_df = (
            self.spark.createDataFrame([], batch_df.schema).limit(0).union(batch_df)
        )
        writes = (
            self._settle(batch_df, metrics["n_cameras"]) if metrics["n_rows"] else {}
        )
        if metrics["n_late"]:
            writes[outputs.LATE_DETECTIONS] = batch_df.where(
                is_late_row
            ).dropDuplicates(["seq"])
        micro_batch.write(writes)

    def _settle(self, batch_df: DataFrame, n_cameras: int) -> dict[Table, DataFrame]:
        """Return telemetry for ticks between each camera's previous and current cutoffs, plus out-of-order detections."""
        prev_tails = batch_df.where(F.col("cut_us").isNotNull())
        ts_us = F.unix_micros("ts")
        on_time_rows = DETECTIONS.conform(batch_df.where(~is_late(self.max_delay)))
        cutoffs = prev_tails.select(*NODE_KEYS, "earlier_cut_us", "cut_us")
        detections = on_time_rows.join(
            cutoffs.hint(
                "broadcast" if n_cameras <= MAX_BROADCAST_CAMERAS else "shuffle_hash"
            ),
            list(NODE_KEYS),
        )
        detections = detections.unionByName(
            tails.explode_tail_detections(prev_tails), allowMissingColumns=True
        )
        is_new = ts_us >= F.col("earlier_cut_us")
        is_from_state = F.isnull("arrival_ts")
        metrics = ObservedMetrics(
            n_new=F.count_if(is_new), n_behind=F.count_if(~is_new & ~is_from_state)
        )
        finalized = materialize(metrics.of(detections.where(ts_us < F.col("cut_us"))))
        writes = {}
        if metrics["n_new"]:
            recent_ticks = alarms.aggregate_camera_ticks(
                finalized.where(~is_new & is_from_state)
            )
            writes[outputs.TELEMETRY], _ = alarms.build_incremental_telemetry(
                finalized.where(is_new), recent_ticks, self.hold
            )
        if metrics["n_behind"]:
            writes[outputs.out_of_order_table(DETECTIONS)] = finalized.where(
                ~is_new & ~is_from_state
            ).dropDuplicates(["seq"])
        return writes
