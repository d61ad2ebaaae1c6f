"""Input tables loaded as Python lists, and shared helpers for the brute-force reference queries."""

import json
import math
from collections import defaultdict

import pyarrow as pa
import pyarrow.parquet as pq

MICROS_PER_SECOND = 1_000_000


class Record(dict):
    """A row whose fields can be read as attributes."""

    def __getattr__(self, name):
        try:
            return self[name]
        except KeyError:
            raise AttributeError(name) from None

    def pick(self, *names, **extra_fields):
        return Record({name: self[name] for name in names}, **extra_fields)


class Fleet:
    """Lazily loads and caches each Parquet table in a folder on first attribute access."""

    def __init__(self, folder, **tables):
        self.folder = folder
        vars(self).update(tables)

    def __getattr__(self, name):
        setattr(self, name, to_records(pq.read_table(f"{self.folder}/{name}.parquet")))
        return getattr(self, name)


def to_records(table):
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return [
        Record(row) for row in pa.table(columns, names=table.column_names).to_pylist()
    ]


def node_of(row):
    return row["site_id"], row["device_id"]


def nodes_by_key(fleet):
    return {node_of(node): node for node in fleet.nodes}


def group_by(rows, *names):
    groups = defaultdict(list)
    for row in rows:
        groups[
            row[names[0]] if len(names) == 1 else tuple(row[name] for name in names)
        ].append(row)
    return groups


def group_by_node(rows):
    return group_by(rows, "site_id", "device_id")


def deduplicate(rows, *names):
    return [group[0] for group in group_by(rows, *names).values()]


def arrival(row):
    return row["arrival_ts"], row["seq"]


def sort_by_arrival(rows):
    return sorted(rows, key=arrival)


def finite(value):
    return value is not None and math.isfinite(value)


def item(values, index):
    return (
        values[index]
        if values is not None and index is not None and 0 <= index < len(values)
        else None
    )


def ip_to_node_id(ip):
    return ip.replace(".", "_")


def parse_json(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None


def is_number(value):
    return type(value) in (int, float)


def is_valid_count(value):
    return type(value) is int and 0 <= value <= 999_999_999
