"""Tests that approximate reports match the exact results within their error bounds."""

import math
from collections import defaultdict

import pytest

from sitewarden.plans import reports
from tests.brute_force import log, safety
from tests.brute_force.fleet import MICROS_PER_SECOND, finite
from tests.brute_force.reports import to_date
from tests.support import collect_records


@pytest.fixture(params=["awkward", "sample"])
def fleet(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(rows, key_columns, values_by_key, percentiles, rank_error):
    assert sorted(tuple(row[name] for name in key_columns) for row in rows) == sorted(
        values_by_key
    )
    for row in rows:
        sorted_values = sorted(values_by_key[tuple(row[name] for name in key_columns)])
        assert row.n_values == len(sorted_values)
        for percentile in percentiles:
            min_rank, max_rank = (
                (percentile / 100 + sign * rank_error) * len(sorted_values)
                for sign in (-1, 1)
            )
            allowed_values = sorted_values[
                max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)
            ]
            assert (
                pytest.approx(row[f"p{percentile:02}"], rel=1e-12, abs=1e-6)
                in allowed_values
            )


def test_pose_distance_quantiles(spark, fleet):
    distances = defaultdict(list)
    for row in safety.detections(fleet):
        for pair in [(9, 10), (0, 11), (10, 0), (10, 6)]:
            if row.label_type == "person" and finite(
                distance := safety.distance(row.keypoints, *pair)
            ):
                distances[row.site_id, row.device_id, *pair].append(distance)
    rows = collect_records(reports.pose_distance_quantiles(spark, fleet.folder))
    assert_quantiles(
        rows,
        ("site_id", "device_id", "point_a", "point_b"),
        distances,
        (5, 50, 95),
        0.005,
    )


def test_delivery_lag_quantiles(spark, fleet):
    lags = defaultdict(list)
    for row in safety.detections(fleet):
        lags[row.site_id, "detections"].append(
            (row.arrival_ts - row.ts) / MICROS_PER_SECOND
        )
    for row in fleet.model_updates:
        if finite(row.ts):
            lags[row.site_id, "model_updates"].append(
                row.arrival_ts / MICROS_PER_SECOND - row.ts
            )
    rows = collect_records(reports.delivery_lag_quantiles(spark, fleet.folder))
    assert_quantiles(rows, ("site_id", "feed"), lags, (50, 90, 99), 0.005)


def test_distinct_traffic(spark, fleet):
    groups = defaultdict(list)
    for row in fleet.messages:
        groups[to_date(row.arrival_ts), log.get_message_kind(row.topic)].append(
            (row.site_id, row.topic, row.payload)
        )
    rows = collect_records(reports.distinct_traffic(spark, fleet.folder))
    assert sorted((row.day, row.kind) for row in rows) == sorted(groups)
    for row in rows:
        deliveries = groups[row.day, row.kind]
        assert row.n_deliveries == len(deliveries)
        assert row.n_bytes == sum(
            len((payload or "").encode()) for *_, payload in deliveries
        )
        assert row.n_distinct == pytest.approx(len(set(deliveries)), rel=0.03)
