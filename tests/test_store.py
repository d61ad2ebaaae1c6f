"""Tests that output tables stay consistent across reruns, merges and interrupted writes."""

import re
import shutil
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from sitewarden.sources import folders
from sitewarden.sources import store as store_module
from sitewarden.sources.store import Store, Table, day_filter_for_period
from tests.support import get_scanned_day_partitions, get_physical_plan

SCHEMA = "site_id string, item int, value string"
KEY = ("site_id", "item")
LAYOUT = {"dated_by": "ts", "kept_apart_by": ("site_id",)}
PLAIN_TABLE = Table("plain", SCHEMA, KEY)
PARTITIONED_TABLE = Table("by_site", f"{SCHEMA}, ts timestamp", KEY, **LAYOUT)
REVISABLE_TABLE = Table(
    "revisable", f"{SCHEMA}, ts timestamp", KEY, **LAYOUT, revisable=True
)


@pytest.fixture
def store(spark, out):
    return Store(spark, out)


@pytest.fixture
def frame(spark):
    """Return a DataFrame factory that sets ``ts`` to ``item`` days after the Unix epoch."""
    ts = F.timestamp_seconds(F.coalesce("item", F.lit(0)) * 86_400)
    return (
        lambda *rows: spark.createDataFrame(rows, SCHEMA)
        .coalesce(1)
        .withColumn("ts", ts)
    )


def stored(store, table):
    return sorted(map(tuple, store.read(table).drop("ts").collect()), key=repr)


def test_unwritten_table_reads_as_empty(store):
    assert store.read(REVISABLE_TABLE).schema == REVISABLE_TABLE.struct
    assert stored(store, REVISABLE_TABLE) == []


@pytest.mark.parametrize(
    "table",
    [PLAIN_TABLE, PARTITIONED_TABLE, REVISABLE_TABLE],
    ids=lambda table: table.name,
)
def test_append_skips_existing_keys_including_nulls_and_special_values(
    store, frame, table
):
    initial_rows = [("", 1, "a"), ("007", None, "b"), ("x/y=z", 1, "c")]
    store.append(table, frame(*initial_rows))
    store.append(
        table, frame(("", 1, "again"), ("007", None, "again"), ("z", 2, "new"))
    )
    assert stored(store, table) == [*initial_rows, ("z", 2, "new")]


def test_temporary_files_from_interrupted_write_are_not_committed(
    store, frame, tmp_path
):
    frame(("a", 1, "x")).write.parquet(str(tmp_path / "task"))
    stale_task_dir = Path(
        store.root, PLAIN_TABLE.name, "_temporary/0/task_202601010000_0001_m_000000"
    )
    stale_task_dir.mkdir(parents=True)
    shutil.copy(next((tmp_path / "task").glob("part-*")), stale_task_dir)
    store.append(PLAIN_TABLE, frame(("a", 1, "x"), ("a", 2, "y")))
    assert stored(store, PLAIN_TABLE) == [("a", 1, "x"), ("a", 2, "y")]


def test_step_appends_are_idempotent_and_read_as_one_table(store, frame):
    for step_id, item in [(0, 1), (1, 2), (1, 2)]:
        store.step(step_id).append(PARTITIONED_TABLE, frame(("a", item, "x")))
    assert stored(store, PARTITIONED_TABLE) == [("a", 1, "x"), ("a", 2, "x")]
    assert stored(store.step(1), PARTITIONED_TABLE) == [("a", 2, "x")]
    assert [
        store.step(step_id).is_written(PARTITIONED_TABLE) for step_id in (1, 2)
    ] == [True, False]


def test_step_append_can_follow_full_load(store, frame):
    store.append(PLAIN_TABLE, frame(("a", 1, "x")))
    store.step(0).append(PLAIN_TABLE, frame(("a", 2, "x")))
    assert stored(store, PLAIN_TABLE) == [("a", 1, "x"), ("a", 2, "x")]


def test_merge_upserts_deletes_and_reinserts_rows(store, frame):
    store.append(
        REVISABLE_TABLE, frame(("a", 1, "old"), ("a", 2, "old"), ("b", 1, "old"))
    )
    store.merge(REVISABLE_TABLE, frame(("a", 1, "new"), ("c", 1, "new")))
    assert stored(store, REVISABLE_TABLE) == [
        ("a", 1, "new"),
        ("a", 2, "old"),
        ("b", 1, "old"),
        ("c", 1, "new"),
    ]
    sites_df = frame(("a", 0, ""), ("c", 0, "")).select("site_id")
    store.merge(REVISABLE_TABLE, frame(("a", 3, "only")), replacing=sites_df)
    assert stored(store, REVISABLE_TABLE) == [("a", 3, "only"), ("b", 1, "old")]
    store.merge(REVISABLE_TABLE, frame(("a", 2, "back")))
    assert stored(store, REVISABLE_TABLE) == [
        ("a", 2, "back"),
        ("a", 3, "only"),
        ("b", 1, "old"),
    ]


def test_key_lookup_pushes_down_range_predicate(store, frame):
    store.merge(REVISABLE_TABLE, frame(*[("a", item, "x") for item in range(6)]))
    matched_df = store.matching(
        REVISABLE_TABLE, frame(("", 2, ""), ("", 4, "")).select("item")
    )
    assert sorted(row.item for row in matched_df.collect()) == [2, 4]
    assert "GreaterThanOrEqual(item,2), LessThanOrEqual(item,4)" in get_physical_plan(
        matched_df
    )


def test_revisions_are_compacted_into_snapshot(store, frame, monkeypatch):
    monkeypatch.setattr(store_module, "REVISIONS_PER_SNAPSHOT", 2)
    for item in range(3):
        store.merge(REVISABLE_TABLE, frame(("a", 0, str(item)), ("b", item, "x")))
    assert stored(store, REVISABLE_TABLE) == [
        ("a", 0, "2"),
        ("b", 0, "x"),
        ("b", 1, "x"),
        ("b", 2, "x"),
    ]
    assert Path(store.root, REVISABLE_TABLE.name, "snapshot=1/revision=1").is_dir()


def test_replace_is_visible_only_after_commit(store, frame):
    store.append(REVISABLE_TABLE, frame(("a", 1, "old")))
    Path(store.root, REVISABLE_TABLE.name, "snapshot=1/revision=0").mkdir(parents=True)
    assert stored(store, REVISABLE_TABLE) == [("a", 1, "old")]
    store.replace(REVISABLE_TABLE, frame(("b", 1, "new")))
    assert stored(store, REVISABLE_TABLE) == [("b", 1, "new")]


def test_merge_is_visible_only_after_commit(store, frame, faults):
    store.append(REVISABLE_TABLE, frame(("a", 0, "old")))
    with faults.breaking(store.root):
        store.merge(REVISABLE_TABLE, frame(*[("a", item, "new") for item in range(9)]))
    store.merge(REVISABLE_TABLE, frame(("b", 1, "later")))
    assert stored(store, REVISABLE_TABLE) == [("a", 0, "old"), ("b", 1, "later")]


def test_append_prunes_day_partitions_when_checking_existing_keys(
    store, frame, monkeypatch
):
    store.append(PARTITIONED_TABLE, frame(*[("a", item, "x") for item in range(6)]))
    plans = []
    monkeypatch.setattr(
        Store,
        "_write",
        lambda store, table, df, path, partitioned: plans.append(get_physical_plan(df)),
    )
    store.append(PARTITIONED_TABLE, frame(("a", 2, "again"), ("b", 3, "new")))
    assert re.search(
        r"PartitionFilters: [^\]]*>= 1970-01-03[^\]]*<= 1970-01-04", plans[0]
    )


def test_period_filter_scans_only_overlapping_day_partitions(store, frame):
    store.append(PARTITIONED_TABLE, frame(*[("a", item, "x") for item in range(4)]))
    noon = datetime(1970, 1, 2, 12, tzinfo=UTC)
    midnight = datetime(1970, 1, 4, tzinfo=UTC)
    days_by_period = {
        (noon, midnight): "23",
        (None, noon): "12",
        (midnight, None): "4",
        (None, None): "1234",
    }
    for period, days in days_by_period.items():
        assert get_scanned_day_partitions(
            store.read(PARTITIONED_TABLE, day_filter_for_period(*period))
        ) == {f"1970-01-0{day}" for day in days}


def test_append_only_table_rejects_merge(store, frame):
    with pytest.raises(ValueError, match="append-only"):
        store.merge(PLAIN_TABLE, frame(("a", 1, "x")))


def test_cleanup_preserves_preexisting_folders(spark, tmp_path):
    (tmp_path / "theirs").mkdir()
    managed_folders = folders.ManagedFolders(spark)
    for name in ("theirs", "first", "second"):
        managed_folders.make(str(tmp_path / name))
    managed_folders.keep_only_latest(1)
    assert sorted(path.name for path in tmp_path.iterdir()) == ["second", "theirs"]
