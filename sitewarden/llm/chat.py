"""Format conversations as training text with turn delimiters and loss spans."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sitewarden.llm.tables import materialize_to_parquet, map_partition_rows
from sitewarden.llm.template_compiler import (
    ChatTemplate,
    compile_template,
    from_one_line,
    unescape,
)
from sitewarden.session import get_shuffle_partitions

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHATML_TEMPLATE = r"""
{%- for message in messages -%}
    {{- turn_start ~ (message.role | one_line | escape) ~ '\n' -}}
    {%- if message.role in trained_roles -%}
        {%- generation -%}
            {{- message.content | escape -}}
            {{- turn_end if train_on_turn_end -}}
        {%- endgeneration -%}
        {{- turn_end if not train_on_turn_end -}}
    {%- else -%}
        {{- message.content | escape -}}
        {{- turn_end -}}
    {%- endif -%}
    {{- '\n' -}}
{%- endfor -%}
{%- if add_generation_prompt -%}
    {{- turn_start ~ 'assistant\n' -}}
{%- endif -%}
"""
CHATML_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}\n", re.DOTALL
)

PARTS_SCHEMA = """conv_id bigint, first_turn bigint, n_turns bigint, is_last boolean, text string,
    loss_spans array<struct<start: bigint, `end`: bigint>>"""
DIGEST_SCHEMA = "n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

PART_BYTES = 8 << 20
# Estimated overhead per turn, in addition to its text.
TURN_BYTES = 256


def build_chatml_template(
    train_on_turn_end: bool = False, add_generation_prompt: bool = False
) -> ChatTemplate:
    """Build a ChatML template that applies the loss to assistant messages and escapes embedded special tokens."""
    return compile_template(
        CHATML_TEMPLATE,
        turn_start=TURN_START,
        turn_end=TURN_END,
        trained_roles=("assistant",),
        train_on_turn_end=train_on_turn_end,
        add_generation_prompt=add_generation_prompt,
    )


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``build_chatml_template`` back into each turn's original role and text."""
    return [
        (from_one_line(unescape(role)), unescape(content))
        for role, content in CHATML_TURN_PATTERN.findall(text)
    ]


def format_conversations(
    turns: DataFrame, template: ChatTemplate, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Render ``turns`` (conv_id, turn, role, text), passing each to the template as ``role`` and ``content``.

    Returns conv_id, first_turn, n_turns, is_last, text and ``loss_spans`` (code point offsets into the text), with one
    row per conversation. A conversation larger than ``part_bytes`` is split across tasks and returned as several
    rows. Concatenating their texts in order of ``first_turn``, the number of preceding turns, gives the full text.

    A null role or text is treated as an empty string. Null turn numbers sort last, ties are broken by role and text,
    and duplicate rows are kept. Rows with a null conv_id form one conversation. Other columns are ignored, and empty
    input returns no rows.
    """
    rows = turns.select(
        F.col("conv_id").cast("bigint"),
        "turn",
        F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("content"),
    )
    n_bytes = F.sum(F.octet_length("content") + TURN_BYTES)
    sizes = rows.groupBy(F.col("conv_id").alias("long_id")).agg(n_bytes.alias("n"))
    oversized = materialize_to_parquet(
        sizes.where(F.col("n") > part_bytes), "long-conversations"
    )
    oversized_bytes = oversized.agg(F.sum("n")).first()[0]
    if not oversized_bytes:
        return _render(_as_single_part(rows), template)
    join_condition = F.col("conv_id").eqNullSafe(F.col("long_id"))
    split_rows = _split_conversations(
        rows.join(oversized, join_condition, "left_semi"),
        2 * oversized_bytes // part_bytes,
    )
    return _render(
        _as_single_part(rows.join(oversized, join_condition, "left_anti")).unionByName(
            split_rows
        ),
        template,
    )


def digest_conversations(parts: DataFrame) -> DataFrame:
    """Compute digests of the ChatML output of ``format_conversations``, for validation against the source data.

    For each conv_id, returns ``n_turns``, ``formatted_chars``, the SHA-256 of every turn's newline-terminated role and
    text, and the length and SHA-256 of the text in the loss spans. SHA-256 is sequential, so the parts of a split
    conversation are streamed through one task; for single-part conversations, only the digests are shuffled. Rows
    with a null conv_id form one conversation, and empty input returns no rows.
    """
    partial_results = map_partition_rows(
        parts,
        _digest_complete_conversations,
        f"{PARTS_SCHEMA}, digest struct<{DIGEST_SCHEMA}>",
    )
    sorted_parts = partial_results.repartition("conv_id").sortWithinPartitions(
        "conv_id", "first_turn"
    )
    return map_partition_rows(
        sorted_parts,
        _digest_remaining_conversations,
        f"conv_id bigint, {DIGEST_SCHEMA}",
    )


def _digest_complete_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    for part in parts:
        is_complete = part["first_turn"] == 0 and part["is_last"]
        yield (
            {"conv_id": part["conv_id"], "digest": _compute_digest([part])}
            if is_complete
            else part
        )


def _digest_remaining_conversations(parts: Iterator[dict]) -> Iterator[dict]:
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        first_part = next(conv_parts)
        yield {
            "conv_id": conv_id,
            **(
                first_part["digest"] or _compute_digest(chain([first_part], conv_parts))
            ),
        }


def _compute_digest(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["text"])
        for role, text in parse_chatml(part["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            counts["n_turns"] += 1
        for span in part["loss_spans"]:
            text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(text.encode())
            counts["loss_chars"] += len(text)
    return {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
        **counts,
    }


def _as_single_part(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"first_turn": F.lit(0).cast("bigint"), "is_last": F.lit(True)}
    )


def _split_conversations(rows: DataFrame, n_partitions: int) -> DataFrame:
    """Range-partition conversations into parts, adding each part's ``first_turn`` offset and ``is_last`` flag."""
    rows = materialize_to_parquet(
        rows.withColumn("row_no", F.monotonically_increasing_id()), "turns"
    )
    sort_keys = ["conv_id", F.asc_nulls_last("turn"), "role", "content", "row_no"]
    partitioned = materialize_to_parquet(
        rows.repartitionByRange(n_partitions, *sort_keys).withColumn(
            "range_no", F.spark_partition_id()
        ),
        "turns",
    )
    conv_window = Window.partitionBy("long_id").orderBy("range_no")
    part_offsets = (
        partitioned.groupBy(F.struct("conv_id").alias("long_id"), "range_no")
        .count()
        .select(
            "long_id",
            "range_no",
            (F.sum("count").over(conv_window) - F.col("count")).alias("first_turn"),
            F.lead("count").over(conv_window).isNull().alias("is_last"),
        )
    )
    with_offsets = partitioned.withColumn("long_id", F.struct("conv_id")).join(
        part_offsets, ["long_id", "range_no"]
    )
    return with_offsets.drop("long_id", "range_no", "row_no")


def _render(rows: DataFrame, template: ChatTemplate) -> DataFrame:
    part_keys = ["conv_id", "first_turn"]
    partitioned = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), *part_keys
    )
    sorted_rows = partitioned.sortWithinPartitions(
        *part_keys, F.asc_nulls_last("turn"), "role", "content"
    )
    return map_partition_rows(
        sorted_rows, partial(_render_parts, template), PARTS_SCHEMA
    )


def _render_parts(template: ChatTemplate, rows: Iterator[dict]) -> Iterator[dict]:
    for (conv_id, first_turn, is_last), turns in groupby(
        rows, itemgetter("conv_id", "first_turn", "is_last")
    ):
        messages = [
            {"role": turn["role"], "content": turn["content"]} for turn in turns
        ]
        rendered = template.render(messages, first_turn, is_last)
        yield {
            "conv_id": conv_id,
            "first_turn": first_turn,
            "n_turns": len(messages),
            "is_last": is_last,
            "text": rendered.text,
            "loss_spans": rendered.loss_spans,
        }
