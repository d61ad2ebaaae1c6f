"""Decode the broker log: classify messages into five kinds, validate them and parse their bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sitewarden.functions import json_values as json
from sitewarden.functions.clock import parse_dataset_time
from sitewarden.functions.columns import NODE_KEYS, coalesce_to_empty_array, record
from sitewarden.functions.topics import BODY_FIELDS, message_kind

LOG_ID_COLUMNS = ("seq", *NODE_KEYS, "arrival_ts")
MESSAGE_KINDS = (*BODY_FIELDS, "control", "peers")

# Default recording settings, used when the START command omits them.
DEFAULT_SAVE_INTERVAL = 5.0
DEFAULT_MAX_SAVES = 10

# Spark's serialised forms of the JSON numbers 1 and 0, regardless of the sender's formatting.
_ONE_LITERALS = ("1", "1.0")
_ZERO_LITERALS = ("0", "0.0", "-0.0")


def decode(messages: DataFrame, *kinds: str) -> DataFrame:
    """Parse and validate messages of the given kinds, or all messages if no kind is given.

    Adds ``kind``, the parsed payload and a rejection ``reason``, which is null for valid messages.
    Valid agg, train and dataset messages also get ``sender`` and ``sent_ts``.
    """
    kind = F.col("kind")
    document = F.col("json_object")
    classified = messages.withColumn("kind", message_kind(F.col("topic")))
    parsed = json.with_parsed_json(
        classified.where(kind.isin(*kinds)) if kinds else classified, "payload"
    )
    has_body = (
        F.when(kind == "dataset", json.is_non_empty_array(_raw_body("dataset")))
        .when(kind == "agg", json.as_object(_raw_body("agg")).isNotNull())
        .otherwise(json.as_object(_raw_body("train")).isNotNull())
    )
    reason = (
        F.when(kind == "other", "unknown_topic")
        .when(kind == "peers", F.when(F.isnull("json_array"), "bad_json"))
        .when(document.isNull(), "bad_json")
        .when(
            kind == "control",
            F.when(json.as_string(document["command"]).isNull(), "no_command"),
        )
        .when(F.isnull("sender"), "no_id")
        .when(F.isnull("sent_ts"), "no_ts")
        .when(~has_body, "no_body")
    )
    is_valid_with_sender = kind.isin(*BODY_FIELDS) & F.isnull("reason")
    return (
        parsed.withColumns(
            {
                "sender": json.as_string(document["id"]),
                "sent_ts": json.as_number(document["ts"]),
            }
        )
        .withColumn("reason", reason)
        .withColumns(
            {
                name: F.when(is_valid_with_sender, F.col(name))
                for name in ("sender", "sent_ts")
            }
        )
    )


def parse_messages_of_kind(
    messages: DataFrame, kind: str, *extra_columns: str
) -> DataFrame:
    """Return valid messages of one kind with the payload parsed into columns. Other kinds are not parsed."""
    sender_columns = ("sender", "sent_ts") if kind in BODY_FIELDS else ()
    valid = decode(messages, kind).where(F.isnull("reason"))
    return valid.select(
        *LOG_ID_COLUMNS,
        *extra_columns,
        *sender_columns,
        *[value.alias(name) for name, value in _body(kind).items()],
    )


def with_parsed_bodies(
    decoded: DataFrame, kinds: Sequence[str] = MESSAGE_KINDS
) -> DataFrame:
    """Apply ``select_message_metadata``, adding a ``<kind>_body`` struct per kind, set for its valid messages."""
    bodies = {
        f"{kind}_body": F.when(
            (F.col("kind") == kind) & F.isnull("reason"), record(**_body(kind))
        )
        for kind in kinds
    }
    return select_message_metadata(decoded, **bodies)


def select_message_metadata(decoded: DataFrame, **extracted: Column) -> DataFrame:
    """Drop the parsed JSON so messages are cheap to materialise. Only invalid messages keep their payload."""
    output_columns = {
        **extracted,
        "payload": F.when(F.col("reason").isNotNull(), F.col("payload")),
    }
    return decoded.withColumns(output_columns).drop("json_object", "json_array")


def rejected(decoded: DataFrame) -> DataFrame:
    """Return invalid messages with their rejection reason and original payload."""
    return decoded.where(F.col("reason").isNotNull()).select(
        *LOG_ID_COLUMNS, "topic", "kind", "reason", "payload"
    )


def dataset_elements() -> Column:
    """Return the untyped rows of a decoded dataset message."""
    return json.as_array(_raw_body("dataset"))


def _raw_body(kind: str) -> Column:
    return F.col("json_object")[BODY_FIELDS[kind]]


def _body(kind: str) -> dict[str, Column]:
    if kind == "control":
        return _parse_command()
    if kind == "peers":
        return {
            "n_peers": F.size("json_array"),
            "peers": F.array_compact(F.transform("json_array", _peer)),
        }
    if kind == "dataset":
        return {
            "rows": F.transform(
                F.transform(dataset_elements(), _stringify_fields), _parse_dataset_row
            )
        }
    return {
        "params": F.transform(
            F.map_entries(json.as_object(_raw_body(kind))), _parse_parameter
        )
    }


def _parse_command() -> dict[str, Column]:
    config = json.as_object(F.col("json_object")["config"])
    save_interval = json.as_number(config["save_interval"])
    max_saves = json.as_count(config["max_saves"])
    return {
        "command": json.as_string(F.col("json_object")["command"]),
        "save_interval": F.when(save_interval > 0, save_interval).otherwise(
            DEFAULT_SAVE_INTERVAL
        ),
        "max_saves": F.when(max_saves > 0, max_saves).otherwise(DEFAULT_MAX_SAVES),
    }


def _peer(entry: Column, position: Column) -> Column:
    """Parse a peer list entry ``[ip, node id, device id]``, returning null if it is malformed."""
    parts = json.as_array(entry)
    ip = json.as_string(F.get(parts, 0))
    node_id = json.as_count(F.get(parts, 1))
    device_id = json.as_string(F.get(parts, 2))
    return F.when(
        (F.size(parts) == 3)
        & ip.isNotNull()
        & node_id.isNotNull()
        & device_id.isNotNull(),
        record(
            entry_no=position,
            peer_ip=ip,
            peer_node_id=node_id,
            peer_device_id=device_id,
        ),
    )


def _parse_parameter(entry: Column) -> Column:
    value = entry["value"]
    kind = json.json_type_of(value)
    text = F.when(kind.isin("string", "boolean"), value.cast("string"))
    return record(
        param=entry["key"],
        value_kind=kind,
        number_value=json.as_number(value),
        text_value=text,
    )


def _stringify_fields(element: Column) -> Column:
    """Extract a dataset row's timestamp and serialise its fields to JSON, which is cheaper to compare than variants."""
    fields = F.transform_values(
        json.as_object(element), lambda _, value: F.to_json(value)
    )
    return record(ts=F.try_variant_get(element, "$.ts", "string"), fields=fields)


def _parse_dataset_row(row: Column) -> Column:
    """Parse a dataset row's timestamp and its on/off labels, each stored in a ``<label>_<sender>`` field."""
    suffix = F.concat(F.lit("_"), "sender")

    def labels_matching(literals: tuple[str, ...]) -> Column:
        field_names = F.map_keys(
            F.map_filter(
                row["fields"],
                lambda name, text: text.isin(*literals) & name.endswith(suffix),
            )
        )
        labels = F.transform(
            field_names,
            lambda name: F.left(name, F.length(name) - F.length("sender") - 1),
        )
        return F.sort_array(F.array_remove(coalesce_to_empty_array(labels), ""))

    return record(
        ts=parse_dataset_time(row["ts"]),
        labels_on=labels_matching(_ONE_LITERALS),
        labels_off=labels_matching(_ZERO_LITERALS),
    )
