"""Helpers for running queries and comparing results, ignoring row order and floating-point rounding."""

import json
import math
import re
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from importlib import import_module

from tests.brute_force.fleet import to_records

# Strings that Spark writes for non-finite floats, which JSON cannot represent as numbers.
_NON_FINITE_LITERALS = ("NaN", "Infinity", "-Infinity")


def collect_records(df):
    """Collect a DataFrame as records with timestamps in epoch microseconds."""
    return to_records(df.toArrow())


def get_physical_plan(df):
    """Return a DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_brute_force_impl(query):
    """Return the pure-Python reference implementation of a query, or None if the query is approximate."""
    module_name = query.__module__.removeprefix("sitewarden.plans.")
    return getattr(
        import_module(f"tests.brute_force.{module_name}"), query.__name__, None
    )


def same(actual, expected):
    """Compare values recursively with a float tolerance, parsing JSON strings where a dict or list is expected."""
    if isinstance(expected, dict | list) and isinstance(actual, str):
        actual = json.loads(actual)
    if isinstance(expected, dict):
        has_same_keys = isinstance(actual, dict) and actual.keys() == expected.keys()
        return has_same_keys and all(
            same(actual[key], value) for key, value in expected.items()
        )
    if isinstance(expected, list):
        return (
            isinstance(actual, list)
            and len(actual) == len(expected)
            and all(map(same, actual, expected))
        )
    if isinstance(expected, float) and actual is not None:
        actual = float(actual) if actual in _NON_FINITE_LITERALS else actual
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12)
    return actual == expected


def assert_rows_equal(actual, expected):
    """Assert that both lists contain the same rows, after sorting by their non-float scalar columns."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    inexact_columns = {
        name
        for row in expected
        for name, value in row.items()
        if isinstance(value, float | list | dict)
    }
    sort_columns = sorted(
        {name for row in expected[:1] for name in row} - inexact_columns
    )

    def sort_key(row):
        return [(row[name] is None, row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert same(
            actual_row, expected_row
        ), f"got {actual_row}\ninstead of {expected_row}"


def assert_dataframe_rows(df, expected):
    """Assert that a DataFrame matches a non-empty list of expected rows, comparing only their columns."""
    assert expected
    assert_rows_equal(collect_records(df.select(*expected[0])), expected)


def run_concurrently(request, param_name, func):
    """Yield a dict of futures that run ``func`` on each selected value of a test parameter.

    Intended for module-scoped fixtures. Small Spark jobs spend most of their time in query planning,
    so running several at once speeds up the suite considerably.
    """
    test_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    selected_values = dict.fromkeys(
        params[param_name] for params in test_params if param_name in params
    )
    pool = ThreadPoolExecutor(4)
    yield {value: pool.submit(func, value) for value in selected_values}
    pool.shutdown(cancel_futures=True)


@contextmanager
def with_settings(spark, settings):
    """Temporarily override Spark session settings."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def counted_jobs(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs run inside the block."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(group_id)


def get_shuffle_write_bytes(spark, job_ids):
    """Return the total shuffle bytes written by the stages of the given jobs."""
    sc = spark.sparkContext
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    # Skipped stages are quickly evicted from the status store.
    tracked_stage_ids = filter(sc.statusTracker().getStageInfo, stage_ids)
    return sum(
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id).shuffleWriteBytes()
        for stage_id in tracked_stage_ids
    )


def get_scanned_day_partitions(df):
    """Return the ``utc_day`` partitions read by a DataFrame's Parquet scans."""
    plan = df._jdf.queryExecution().sparkPlan()
    leaves = plan.collectLeaves().iterator()
    days = set()
    while leaves.hasNext():
        scan = leaves.next()
        for partition in (
            scan.inputRDD().partitions() if "parquet" in scan.nodeName() else []
        ):
            days.update(
                *(
                    re.findall("utc_day=([^/]+)", file.toString())
                    for file in partition.files()
                )
            )
    return days
