"""Replay a stored log through a streaming job to backfill its tables or test new settings."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from sitewarden.operators.arrivals import split_into_periods
from sitewarden.sources.store import Store
from sitewarden.streaming.job import FeedJob

DEFAULT_NUM_CHUNKS = 3
# Few tasks write each chunk of a time-ordered log. Small row groups let all cores read it in parallel.
ROW_GROUP_BYTES = 4 << 20


def replay(
    job: FeedJob, log_df: DataFrame, n_chunks: int = DEFAULT_NUM_CHUNKS
) -> Store:
    """Write ``log_df`` to the job's feed directory in time-ordered chunks, then finish the stream.

    The stream restarts from its checkpoint for each chunk, so it never reads a partially written one.
    """
    for chunk_index, period in enumerate(
        split_into_periods(log_df, n_chunks, job.clock)
    ):
        if chunk_index:
            job.catch_up(max_lag=timedelta(0))
        writer = period.of(log_df, job.clock).write.option(
            "parquet.block.size", ROW_GROUP_BYTES
        )
        writer.parquet(job.feed_dir, mode="append")
    return job.finish()
