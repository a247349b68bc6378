"""Input and output schema definitions and schema enforcement."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct, transform, when
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


class SchemaError(ValueError):
    """Raised when a table is missing a column or a column has an incompatible type."""


def _struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_ID = LongType()
_TEXT = StringType()
_TIME = TimestampNTZType()

CLICK_LOG = _struct(dt=_TEXT, customer_id=_ID, item_id=_ID, click_time=_TIME)
CART_LOG = _struct(
    dt=_TEXT, customer_id=_ID, config_id=_ID, simple_id=_ID, occurred_at=_TIME
)
ORDER_LOG = _struct(
    order_date=_TEXT, customer_id=_ID, config_id=_ID, simple_id=_ID, occurred_at=_TIME
)
IMPRESSION_LOG = _struct(
    dt=_TEXT,
    ranking_id=_TEXT,
    customer_id=_ID,
    impressions=ArrayType(_struct(item_id=_ID, is_order=BooleanType())),
)
ACTION_FEED = _struct(
    line_id=_ID,
    received_at=_TIME,
    log_name=_TEXT,
    dt=_TEXT,
    customer_id=_TEXT,
    item_id=_TEXT,
    simple_id=_TEXT,
    occurred_at=_TEXT,
)
IMPRESSION_FEED = _struct(
    line_id=_ID,
    received_at=_TIME,
    dt=_TEXT,
    ranking_id=_TEXT,
    customer_id=_TEXT,
    impressions=_TEXT,
)

INPUT_SCHEMAS = {
    "click_log": CLICK_LOG,
    "cart_log": CART_LOG,
    "order_log": ORDER_LOG,
    "impression_log": IMPRESSION_LOG,
    "action_feed": ACTION_FEED,
    "impression_feed": IMPRESSION_FEED,
}


def _training_set_schema(label: DataType) -> StructType:
    return _struct(
        dt=_TEXT,
        customer_id=_ID,
        ranking_id=_TEXT,
        impression_item=_ID,
        is_order=label,
        action_items=ArrayType(_ID),
        action_types=ArrayType(IntegerType()),
    )


TRAINING_SET = _training_set_schema(label=IntegerType())
SINGLE_CUTOFF_SET = _training_set_schema(label=BooleanType())

# Types accepted in place of each declared type. A date casts back to its original string; a timestamp does not.
_COMPATIBLE_TYPES = {
    _ID: (ByteType, ShortType, IntegerType),
    _TEXT: (DateType,),
    _TIME: (TimestampType,),
}


def conform_to_schema(df: DataFrame, table: str, coerce: bool = False) -> DataFrame:
    """Select and cast columns to match the declared schema of the input ``table``, or raise ``SchemaError``.

    Narrower integers are widened, timezone-aware timestamps are converted using the session time zone, and extra
    columns are dropped. With ``coerce``, any other atomic value, such as a timestamp string, is also cast, and
    becomes null if the cast fails. Nested fields are matched by name.
    """
    declared = INPUT_SCHEMAS[table]
    actual = df.schema
    mismatches = _find_schema_mismatches(actual, declared, table, coerce)
    if mismatches:
        raise SchemaError("; ".join(mismatches))
    if actual.simpleString() == declared.simpleString():
        return df
    return df.select(
        [
            _cast_to_declared_type(
                df[f.name], actual[f.name].dataType, f.dataType
            ).alias(f.name)
            for f in declared
        ]
    )


def require_schema(df: DataFrame, declared: StructType, table: str) -> None:
    """Raise ``SchemaError`` unless ``df`` has exactly the declared columns and types, in any order."""
    expected = {field.name: field.dataType.simpleString() for field in declared}
    if dict(df.dtypes) != expected:
        raise SchemaError(
            f"{table} has the columns {dict(df.dtypes)}, expected {expected}"
        )


def _find_schema_mismatches(
    actual: DataType, declared: DataType, path: str, coerce: bool
) -> list[str]:
    if isinstance(declared, StructType) and isinstance(actual, StructType):
        mismatches = []
        for field in declared:
            field_path = f"{path}.{field.name}"
            if field.name in actual.names:
                mismatches += _find_schema_mismatches(
                    actual[field.name].dataType, field.dataType, field_path, coerce
                )
            else:
                mismatches.append(f"{field_path} is missing")
        return mismatches
    if isinstance(declared, ArrayType) and isinstance(actual, ArrayType):
        return _find_schema_mismatches(
            actual.elementType, declared.elementType, path, coerce
        )
    castable = (
        coerce and isinstance(actual, AtomicType) and isinstance(declared, AtomicType)
    )
    if (
        actual == declared
        or castable
        or isinstance(actual, _COMPATIBLE_TYPES.get(declared, ()))
    ):
        return []
    return [f"{path} is {actual.simpleString()}, expected {declared.simpleString()}"]


def _cast_to_declared_type(
    column: Column, actual: DataType, declared: DataType
) -> Column:
    if actual.simpleString() == declared.simpleString():
        return column
    if isinstance(declared, ArrayType):
        return transform(
            column,
            lambda item: _cast_to_declared_type(
                item, actual.elementType, declared.elementType
            ),
        )
    if isinstance(declared, StructType):
        fields = [
            _cast_to_declared_type(
                column[f.name], actual[f.name].dataType, f.dataType
            ).alias(f.name)
            for f in declared
        ]
        return when(column.isNotNull(), struct(*fields))
    return column.try_cast(declared)
