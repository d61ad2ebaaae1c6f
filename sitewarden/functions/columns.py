"""Column names and helper expressions shared across operators."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Device ids are not unique across sites, so a node is identified by this composite key.
NODE_KEYS = ("site_id", "device_id")


def quote_identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier, for names that come from a rule file."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return the column with exactly this name, even if it contains a dot."""
    return F.col(quote_identifier(name))


def record(**fields: Column | str | float) -> Column:
    """Build a struct from keyword arguments. Non-column values are treated as literals."""
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def is_finite(value: Column | str) -> Column:
    """Check that a number is not null, NaN or infinite. Relies on Spark ordering NaN above infinity."""
    return holds(F.abs(value) < float("inf"))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, since NaN would otherwise pass every ``>=`` comparison."""
    return F.nanvl(value, F.lit(None))


def holds(condition: Column) -> Column:
    """Evaluate ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND. Returns true if there are none."""
    return reduce(and_, conditions, F.lit(True))


def size_or_zero(values: Column | str) -> Column:
    """Return the size of an array, or 0 if it is null."""
    return F.coalesce(F.array_size(values), F.lit(0))


def coalesce_to_empty_array(values: Column | str) -> Column:
    """Replace a null array with an empty one.

    Exploding this instead of a bare column also stops Spark from inferring a non-empty filter, which
    would evaluate an expensive array expression two more times.
    """
    return F.coalesce(values, F.array())


def deduplicate_keep_last(entries: Column, key_field: str) -> Column:
    """Deduplicate array entries by non-null ``key_field``, keeping the last occurrence as a config file would."""
    reversed_keys = F.reverse(entries[key_field])
    return F.filter(
        entries,
        lambda entry, i: F.array_position(reversed_keys, entry[key_field])
        == F.size(entries) - i,
    )
