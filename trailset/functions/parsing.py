"""Strict parsers for string columns.

Spark's casts are lenient: they accept ``'2025-3-1'`` as a date and ``'+7'`` as an ID. Each parser here accepts
one format and returns null for anything else, so invalid values never fail a job, get rounded or overflow.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    lit,
    substring,
    transform,
    trim,
    when,
    xxhash64,
)

from trailset.settings import ACTION_TYPES

# These patterns only check the format. The cast checks that a date exists and that an ID fits in 64 bits.
DAY_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK_PATTERN = r"([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?"
ID_PATTERN = r"-?[0-9]+"

_LISTS_SCHEMA = (
    "lists array<array<struct<item_id:bigint,is_order:boolean>>>, malformed string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def _cast_if_matches(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def parse_day(text: Column) -> Column:
    """Parse a valid date in the years 0001 to 9999, formatted exactly as ``YYYY-MM-DD``."""
    return _cast_if_matches(text, DAY_PATTERN, "date")


def parse_partition_day(text: Column) -> Column:
    """Parse the date prefix of a partition value; some logs append a time of day."""
    return parse_day(substring(text, 1, 10))


def parse_id(text: Column) -> Column:
    """Parse ASCII digits with an optional minus sign as a signed 64-bit integer, ignoring surrounding spaces."""
    return _cast_if_matches(trim(text), ID_PATTERN, "bigint")


def parse_time(text: Column) -> Column:
    """Parse ``YYYY-MM-DD[ T]HH:MM:SS`` with up to six fractional digits, ignoring surrounding spaces."""
    return _cast_if_matches(
        trim(text), f"{DAY_PATTERN}[ T]{CLOCK_PATTERN}", "timestamp_ntz"
    )


def parse_action_type(text: Column) -> Column:
    """Map ``click``, ``cart`` or ``order`` to its action type code, ignoring ASCII case and surrounding spaces."""
    return coalesce(
        *[
            when(trim(text).rlike(rf"(?i)\A{name}\z"), code)
            for name, code in ACTION_TYPES.items()
        ]
    )


def parse_item_list(text: Column) -> Column:
    """Parse a strict JSON array of objects, each with an integer ``item_id`` and an optional ``is_order``.

    On its own, ``from_json`` ignores trailing content and accepts a single object as an array.
    The input is therefore wrapped in two sentinels and is valid only if it is the single value between them.
    The sentinels contain the input's hash, so the input cannot spoof them.
    """
    text_hash = xxhash64(text)
    sentinel = concat(lit('[{"item_id":'), text_hash.cast("string"), lit("}]"))
    wrapped = concat(
        lit('{"lists":['), sentinel, lit(","), text, lit(","), sentinel, lit("]}")
    )

    def extract_if_valid(parsed: Column) -> Column:
        start_sentinel, items, end_sentinel = (
            get(parsed["lists"], i) for i in range(3)
        )
        well_formed = (
            parsed["malformed"].isNull()
            & (array_size(parsed["lists"]) == 3)
            & (get(start_sentinel, 0)["item_id"] == text_hash)
            & (get(end_sentinel, 0)["item_id"] == text_hash)
            & forall(items, lambda item: item["item_id"].isNotNull())
        )
        return when(well_formed, items)

    # Passing the parsed value through a lambda makes Spark parse once instead of once per use.
    return transform(
        array(from_json(wrapped, _LISTS_SCHEMA, _STRICT_JSON_OPTIONS)), extract_if_valid
    )[0]
