"""Keep the tail of each camera's detection feed in Spark's state store.

A camera's *cutoff* is its latest arrival time minus ``max_delay``. Ticks before the cutoff are *finalized*, since no
on-time detection can be added to them; the rest are *open*. The *tail* consists of the open ticks and the last few
finalized ones, which is all the state that later alarms need. Its size depends on the frame rate and on how far the
frame clock runs ahead, not on the length of the feed. Person detections in a finalized tick have already been
reported, so the tail records only whether that tick was a hit.

Tails are mergeable: the tail of a dataset equals the tail of its partitions' combined tails. Each task therefore
pre-aggregates before the shuffle, and a hot camera sends at most one tail to the state store per task flush. State is
written only for cameras that have new data or that time out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from datetime import timedelta
from functools import partial

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from sitewarden.functions.clock import max_timestamp, timedelta_to_micros
from sitewarden.functions.columns import NODE_KEYS
from sitewarden.functions.conditions import PERSON_LABEL, has_type
from sitewarden.operators.arrivals import is_late
from sitewarden.sources.inputs import DETECTIONS, NODE_COLUMNS

_PERSON_FIELDS = (
    "seq",
    "roi_id",
    "label_type",
    "confidence",
    "bbox_coords",
    "keypoints",
)
_STATE_SCHEMA = "earlier_cut_us bigint, ts_us array<bigint>, person array<string>"
_TAILS_SCHEMA = f"{NODE_COLUMNS}, {_STATE_SCHEMA}, cut_us bigint"
# Sentinel timestamp for a row that advances the cutoff without producing a tick.
_NO_TICK_SENTINEL = -(2**62)
# Placeholder that replaces all person detections in a finalized tick.
_PERSON_HIT_JSON = f'{{"seq":0,"label_type":"{PERSON_LABEL}"}}'
# A task flushes its buffered tails once they reach this size.
_FLUSH_BYTES = 32 << 20

# Pairs of (frame timestamp, person JSON). The string is empty if there is no person.
Tail = set[tuple[int, str]]


def get_previous_tails(
    stream_df: DataFrame,
    n_settled: int,
    max_delay: timedelta,
    max_lag: timedelta | None,
) -> DataFrame:
    """Return each updated camera's previous tail, previous cutoff (``earlier_cut_us``) and new cutoff (``cut_us``).

    A tail retains ``n_settled`` finalized ticks. If ``max_lag`` is set, an event-time timeout finalizes an idle
    camera's open ticks as if it were within ``max_lag`` of the feed's latest arrival. Future-dated arrivals do not
    trigger timeouts.
    """
    is_person = has_type(PERSON_LABEL) & ~is_late(max_delay)
    df = stream_df.select(
        *NODE_KEYS,
        F.when(is_late(max_delay), _NO_TICK_SENTINEL)
        .otherwise(F.ifnull(F.unix_micros("ts"), F.lit(_NO_TICK_SENTINEL)))
        .alias("ts_us"),
        F.when(is_person, F.col("seq").cast("string")).alias("person_id"),
        F.when(is_person, F.struct(*_PERSON_FIELDS)).alias("person"),
        F.ifnull(
            F.unix_micros("arrival_ts") - timedelta_to_micros(max_delay),
            F.lit(_NO_TICK_SENTINEL),
        ).alias("cut_us"),
    )
    partial_tails = df.mapInArrow(
        partial(_compute_partition_tails, n_settled),
        df.schema.toNullable().add("is_first", "boolean"),
    )

    # Spark drops rows older than the watermark, so every row is emitted with a null event time. A copy of each tail's
    # first row carries the real event time to advance the watermark.
    arrival_ts = F.timestamp_micros(F.col("cut_us") + timedelta_to_micros(max_delay))
    advances_watermark = arrival_ts.between(
        F.timestamp_micros(F.lit(0)), F.current_timestamp()
    ) & F.lit(max_lag is not None)
    event_times = F.array_distinct(
        F.array(F.lit(None), F.when(F.col("is_first") & advances_watermark, arrival_ts))
    )
    is_open = F.col("ts_us") >= F.col("cut_us")
    is_hit = F.col("person_id").isNotNull()
    person = F.ifnull(
        F.when(is_open, F.to_json("person")).when(is_hit, _PERSON_HIT_JSON), F.lit("")
    ).alias("person")
    events = partial_tails.select(
        *NODE_KEYS,
        "ts_us",
        person,
        "cut_us",
        F.explode(event_times).alias("event_time"),
    )
    events = events.withWatermark(
        "event_time", f"{timedelta_to_micros(max_lag or timedelta(0))} microseconds"
    )

    # Each camera's rows are converted to pandas separately, and a timestamp column costs more than all others combined.
    # Timeouts need the event-time column, which Spark identifies by its metadata, so pass it as integer microseconds.
    event_us = F.unix_micros("event_time").alias(
        "event_us", metadata=events.schema["event_time"].metadata
    )
    return (
        events.select(*NODE_KEYS, "ts_us", "person", "cut_us", event_us)
        .groupBy(*NODE_KEYS)
        .applyInPandasWithState(
            _make_state_update_fn(n_settled, timedelta_to_micros(max_delay)),
            _TAILS_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
    )


def read_final_tails(spark: SparkSession, checkpoint_dir: str) -> DataFrame:
    """Read a finished stream's tails from the state store, with a cutoff that finalizes every tick."""
    state_df = spark.read.format("statestore").load(checkpoint_dir)
    return state_df.select(
        "key.*", "value.groupState.*", F.unix_micros(max_timestamp()).alias("cut_us")
    )


def explode_tail_detections(tails: DataFrame) -> DataFrame:
    """Explode ``tails`` into detections with their camera's two cutoffs. Only open ticks have person details."""
    person_schema = StructType(
        [field for field in DETECTIONS.struct if field.name in _PERSON_FIELDS]
    )
    person = F.from_json(F.nullif("person", F.lit("")), person_schema)
    df = tails.select(
        *NODE_KEYS,
        "earlier_cut_us",
        "cut_us",
        F.inline(F.arrays_zip("ts_us", "person")),
    )
    df = df.withColumns({"ts": F.timestamp_micros("ts_us"), "person": person})
    return df.select(*NODE_KEYS, "earlier_cut_us", "cut_us", "ts", "person.*")


def _compute_partition_tails(
    n_settled: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Reduce a partition to tails, compacting whenever the buffer doubles to bound memory and repeated work."""
    buffer = []
    for batch in batches:
        buffer.append(pa.table(batch))
        if sum(map(len, buffer)) >= 2 * len(buffer[0]):
            buffer = [_compute_tails(pa.concat_tables(buffer), n_settled)]
        if buffer[0].nbytes >= _FLUSH_BYTES:
            yield from _build_tail_batches(buffer, n_settled)
            buffer = []
    if buffer:
        yield from _build_tail_batches(buffer, n_settled)


def _build_tail_batches(tables: list[pa.Table], n_settled: int) -> list[pa.RecordBatch]:
    """Return the tails of ``tables`` as record batches, flagging one row per camera as ``is_first``."""
    tails = _compute_tails(pa.concat_tables(tables), n_settled)
    is_first = ~tails.select(list(NODE_KEYS)).to_pandas().duplicated()
    return tails.append_column("is_first", pa.array(is_first, pa.bool_())).to_batches()


def _compute_tails(table: pa.Table, n_settled: int) -> pa.Table:
    """Return the deduplicated rows of each camera's tail, with ``cut_us`` set to the camera's latest cutoff."""
    pdf = table.drop_columns("person").to_pandas()
    pdf["cut_us"] = pdf.groupby(list(NODE_KEYS), dropna=False)["cut_us"].transform(
        "max"
    )
    pdf = pdf.drop_duplicates()
    finalized = pdf[pdf["ts_us"] < pdf["cut_us"]]
    recency_rank = finalized.groupby(list(NODE_KEYS), dropna=False)["ts_us"].rank(
        "dense", ascending=False
    )
    pdf = pdf.drop(recency_rank.index[recency_rank > n_settled])
    cutoff_index = table.schema.get_field_index("cut_us")
    return table.take(pdf.index.to_numpy()).set_column(
        cutoff_index, table.field(cutoff_index), pa.array(pdf["cut_us"])
    )


def _make_state_update_fn(
    n_settled: int, delay_us: int
) -> Callable[..., Iterator[pd.DataFrame]]:
    """Build the state function that merges partial tails into a camera's state and emits its previous tail."""
    columns = pd.Index([*NODE_KEYS, "earlier_cut_us", "ts_us", "person", "cut_us"])

    def update_state(
        key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        prev_cutoff, timestamps, people = (
            state.get if state.exists else (_NO_TICK_SENTINEL + 1, [], [])
        )
        cutoff, tail = prev_cutoff, set(zip(timestamps, people, strict=True))
        watermark_ms = state.getCurrentWatermarkMs()
        if state.hasTimedOut:
            # Advance the cutoff only as far as needed, so a camera that resumes loses only rows up to these ticks.
            cutoff = max(
                [
                    cutoff,
                    *(
                        ts + 1
                        for ts in timestamps
                        if ts + delay_us < watermark_ms * 1000
                    ),
                ]
            )
            tail = _trim_tail(tail, cutoff, n_settled)
        else:
            for pdf in pdfs:
                new_rows = zip(
                    pdf["ts_us"].tolist(), pdf["person"].tolist(), strict=True
                )
                cutoff = max([cutoff, *pdf["cut_us"].tolist()])
                tail = _trim_tail(
                    tail | {row for row in new_rows if row[0] >= prev_cutoff},
                    cutoff,
                    n_settled,
                )

        sorted_tail = sorted(tail)
        state.update(
            (
                cutoff,
                [ts for ts, _ in sorted_tail],
                [person for _, person in sorted_tail],
            )
        )
        first_open_ts = next((ts for ts, _ in sorted_tail if ts >= cutoff), None)
        if first_open_ts is not None:
            state.setTimeoutTimestamp(
                max((first_open_ts + delay_us) // 1000, watermark_ms, 1)
            )
        # With dtype inference, building and concatenating this single-row DataFrame costs more than all of the above.
        yield pd.DataFrame(
            [(*key, prev_cutoff, list(timestamps), list(people), cutoff)],
            columns=columns,
            dtype=object,
        )

    return update_state


def _trim_tail(tail: Tail, cutoff: int, n_settled: int) -> Tail:
    oldest_ts = min(
        sorted({ts for ts, _ in tail if ts < cutoff})[-n_settled:], default=cutoff
    )
    return {
        (ts, person if ts >= cutoff else _compact_settled_person(person))
        for ts, person in tail
        if ts >= oldest_ts
    }


def _compact_settled_person(person: str) -> str:
    """Replace a finalized tick's person JSON with the hit placeholder. A person without a ``seq`` is not a hit."""
    return _PERSON_HIT_JSON if person.startswith('{"seq":') else ""
