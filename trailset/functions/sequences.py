"""Column expressions for action sequences.

A history has two representations. For sorting and merging it is an ``entries`` column, an array of
``(action_time, action_type, item_id)`` structs; the field order defines tie-breaking, and a descending sort puts
the latest action first. Once sorted, it is split into one *aligned array* per field, which takes half the
space and is much faster to slice and store.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_remove,
    array_size,
    arrays_zip,
    col,
    collect_list,
    expr,
    flatten,
    get,
    greatest,
    lit,
    size,
    sort_array,
)

from trailset.settings import PADDING

# Maps each aligned array column to its struct field, in sort key order.
ALIGNED_FIELDS = {
    "action_times": "action_time",
    "action_types": "action_type",
    "action_items": "item_id",
}
ENTRY_FIELDS = tuple(ALIGNED_FIELDS.values())
ENTRIES_TYPE = "array<struct<action_time:timestamp_ntz,action_type:int,item_id:bigint>>"

# The two model input arrays and their element types.
SEQUENCE_TYPES = {"action_items": "bigint", "action_types": "int"}
SEQUENCE_COLUMNS = tuple(SEQUENCE_TYPES)


def take_latest_entries(entries: Column, max_actions: int) -> Column:
    """Return the latest ``max_actions`` entries of an array, newest first."""
    return F.slice(sort_array(entries, asc=False), 1, max_actions)


def merge_latest_entries(max_actions: int) -> Column:
    """Aggregate a bounded number of ``entries`` arrays into one history, ignoring null arrays."""
    return take_latest_entries(flatten(collect_list("entries")), max_actions).alias(
        "entries"
    )


def unzip_entries(*col_names: str, entries: str = "entries") -> list[Column]:
    """Extract the named aligned arrays from an array of structs.

    There are no nulls to remove: ``array_compact`` only marks the elements as non-nullable for the Parquet writer.
    """
    return [
        array_compact(f"{entries}.{ALIGNED_FIELDS[name]}").alias(name)
        for name in col_names
    ]


def zip_entries(*extra_cols: str) -> Column:
    """Zip the three aligned arrays into ``entries``, adding a struct field for each array in ``extra_cols``."""
    fields = [col(name).alias(field) for name, field in ALIGNED_FIELDS.items()]
    return arrays_zip(*fields, *extra_cols).alias("entries")


def last_action_time() -> Column:
    """Return the timestamp of the latest action in ``entries``, or null if there are none."""
    return get("entries", 0)["action_time"].alias("last_action_time")


def pad_sequences(length: int, keep_null: bool = False) -> list[Column]:
    """Right-pad both sequence columns with zeros to ``length``. Inputs must not exceed that length.

    A null history becomes all zeros, or stays null if ``keep_null`` is set.
    """
    columns = []
    for name, element_type in SEQUENCE_TYPES.items():
        values = name if keep_null else f"coalesce({name}, array())"
        # Pad with a zero of the element type so that Spark does not cast every element.
        padding = f"array_repeat({element_type}({PADDING}), {length} - size({values}))"
        columns.append(expr(f"concat({values}, {padding})").alias(name))
    return columns


def count_occurrences(col_name: str, value: Column | int) -> Column:
    """Count occurrences of ``value`` in an array column. Unlike ``filter``, this supports codegen."""
    return array_size(col_name) - array_size(array_remove(col_name, value))


def consecutive_item_pairs() -> Column:
    """Return an array of ``(earlier, later)`` structs, one per pair of consecutive ``action_items``."""
    num_pairs = greatest(size("action_items") - 1, lit(0))
    earlier, later = (F.slice("action_items", start, num_pairs) for start in (2, 1))
    return arrays_zip(earlier.alias("earlier"), later.alias("later"))
