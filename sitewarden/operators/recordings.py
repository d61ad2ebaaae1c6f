"""Group frames into recording runs (from a START to the next command) and split the runs into timed save batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitewarden.functions.clock import seconds_to_micros
from sitewarden.functions.columns import NODE_KEYS, holds
from sitewarden.operators.messages import parse_messages_of_kind
from sitewarden.operators.ordered import order_by_arrival, following, asof_join
from sitewarden.operators.throttle import ROWS_PER_SPLIT, Throttle, with_leaders
from sitewarden.session import materialize

START, STOP = "START", "STOP"
FRAME_ID_COLUMNS = ("frame_id", *NODE_KEYS, "ts")


def commands(messages: DataFrame) -> DataFrame:
    """Parse the START and STOP commands in the broker log, materialised because every consumer reads them twice."""
    return materialize(
        parse_messages_of_kind(messages, "control").where(
            F.col("command").isin(START, STOP)
        )
    )


def assign_runs(
    df: DataFrame, commands: DataFrame, row_id: str = "frame_id"
) -> DataFrame:
    """Keep the rows whose ``ts`` falls within a run on their node, and add the run's ``run_seq`` and settings."""
    return (
        asof_join(df, commands, "ts", row_id, "run")
        .where(F.col("run.command") == START)
        .withColumns(
            {
                "run_seq": F.col("run.seq"),
                "start_ts": F.col("run.arrival_ts"),
                "save_interval": F.col("run.save_interval"),
                "max_saves": F.col("run.max_saves"),
            }
        )
        .drop("run")
    )


def get_run_boundaries(commands: DataFrame) -> DataFrame:
    """Return each START keyed by ``run_seq``, with the next command's arrival_ts, seq and command as ``end``."""
    with_end = following(
        commands,
        order_by_arrival(),
        end=(F.min, F.struct("arrival_ts", "seq", "command")),
    )
    return with_end.where(F.col("command") == START).withColumnRenamed("seq", "run_seq")


def summarise_runs(commands: DataFrame, frames: DataFrame) -> DataFrame:
    """Return one row per run with its settings, the command that ended it and its frame count."""
    frame_counts = (
        assign_runs(frames.select(*FRAME_ID_COLUMNS), commands)
        .groupBy("run_seq")
        .count()
    )
    return (
        get_run_boundaries(commands)
        .join(frame_counts, "run_seq", "left")
        .select(
            "run_seq",
            *NODE_KEYS,
            F.col("arrival_ts").alias("start_ts"),
            F.col("end.arrival_ts").alias("end_ts"),
            F.col("end.command").alias("ended_by"),
            "save_interval",
            "max_saves",
            F.coalesce("count", F.lit(0)).alias("n_frames"),
        )
    )


def assign_save_batches(
    frames: DataFrame,
    commands: DataFrame,
    last_saves: DataFrame | None = None,
    piece_rows: int = ROWS_PER_SPLIT,
) -> DataFrame:
    """Return the frames saved by each run, with their ``batch_no`` and a ``closes`` flag on each batch's closing frame.

    A batch closes at the first frame at least ``save_interval`` after the previous close. A run keeps
    up to ``max_saves`` batches, and ``fills`` marks the frame that closes the last allowed batch. To
    resume from earlier frames, pass each run's latest closing frame as ``last_saves``.
    """
    run_frames = assign_runs(frames.select(*FRAME_ID_COLUMNS), commands)
    n_saved = F.lit(0)
    interval_start = F.col("start_ts")
    if last_saves is not None:
        progress = last_saves.select(
            "run_seq", F.col("batch_no").alias("n_saved"), F.col("ts").alias("saved_ts")
        )
        run_frames = run_frames.join(progress, "run_seq", "left")
        n_saved = F.coalesce("n_saved", n_saved)
        interval_start = F.coalesce("saved_ts", interval_start)
    interval_us = seconds_to_micros(F.col("save_interval"))
    save_throttle = Throttle(
        keys=["run_seq"],
        time="ts",
        row_id="frame_id",
        wait_us=interval_us,
        eligible=F.unix_micros("ts") >= F.unix_micros(interval_start) + interval_us,
    )
    closes_batch = holds(F.col("leader_id") == F.col("frame_id"))
    batch_no = n_saved + F.col("n_leaders") + (~closes_batch).cast("int")
    return (
        with_leaders(run_frames, save_throttle, piece_rows)
        .where(batch_no <= F.col("max_saves"))
        .withColumn("fills", closes_batch & (batch_no == F.col("max_saves")))
        .select(
            *FRAME_ID_COLUMNS,
            "run_seq",
            batch_no.cast("int").alias("batch_no"),
            closes_batch.alias("closes"),
            "fills",
        )
    )


def summarise_batches(saved_frames: DataFrame) -> DataFrame:
    """Return one row per save batch. ``closed`` can be false only for the last batch of a run."""
    return saved_frames.groupBy("run_seq", "batch_no", *NODE_KEYS).agg(
        F.bool_or("closes").alias("closed"),
        F.count("*").alias("n_frames"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.struct("ts", "frame_id"))["frame_id"].alias("last_frame_id"),
    )
