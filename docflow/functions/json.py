"""Strict JSON parsing and typed extraction using variants.

``from_json`` is too permissive for messages and model output: it accepts single quotes and trailing text, and
coerces numbers to strings. Text is therefore parsed into a variant, which preserves each value's JSON type, and
the schema is applied to the variant.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    lit,
    schema_of_variant,
    struct,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructType,
    TimestampType,
    VariantType,
)

from docflow.functions.evaluation import bind_once
from docflow.functions.times import parse_iso


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. By default, Spark rejects the entire input."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_object(text: Column) -> Column:
    """Parse a single strict JSON object into a variant, allowing surrounding whitespace; null if invalid."""
    return _parse(text, "variant")


def parse_as(text: Column, schema_ddl: str) -> Column:
    """Parse a strict JSON object into a ``schema_ddl`` struct using the ``read_as`` rules; null if invalid."""
    schema = StructType.fromDDL(schema_ddl)
    return bind_once(
        _parse(text, to_variant_schema(schema)),
        lambda unpacked: _convert(unpacked, schema, False),
    )


def _parse(text: Column, target_type: str) -> Column:
    allow_duplicate_keys(SparkSession.active())

    def parse(json_text: Column) -> Column:
        # The parser ignores anything after the first value, so parse [text, sentinel] and verify the sentinel
        # is reached. The sentinel is a hash of the text, so the input cannot spoof it.
        sentinel = xxhash64(json_text)
        wrapped = try_parse_json(
            concat(lit("["), json_text, lit(","), sentinel.cast("string"), lit("]"))
        )

        def unwrap(pair: Column) -> Column:
            return when(
                try_variant_get(pair, "$[1]", "bigint") == sentinel,
                try_variant_get(pair, "$[0]", target_type),
            )

        return when(json_text.rlike(r"\A\s*\{"), bind_once(wrapped, unwrap))

    return bind_once(text, parse)


def to_variant_schema(data_type: DataType) -> str:
    """Return the type's DDL with scalars replaced by variants. Casting to it unpacks a value in one pass."""
    if isinstance(data_type, StructType):
        return f"struct<{','.join(f'`{field.name}`:{to_variant_schema(field.dataType)}' for field in data_type)}>"
    if isinstance(data_type, ArrayType):
        return f"array<{to_variant_schema(data_type.elementType)}>"
    if isinstance(data_type, MapType):
        return f"map<string,{to_variant_schema(data_type.valueType)}>"
    return "variant"


def get_field(value: Column, name: str) -> Column:
    """Return an object's field as a variant, or null if it is missing. Names are case-sensitive."""
    return try_variant_get(value, f'$["{name}"]', "variant")


def entries(value: Column) -> Column:
    """Convert a JSON object to a map of keys to variants; null for any other value."""
    return value.try_cast("map<string,variant>")


def is_string(value: Column) -> Column:
    """Check whether the variant is a JSON string."""
    return schema_of_variant(value) == "STRING"


def is_number(value: Column) -> Column:
    """Check whether the variant is a JSON number."""
    return schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def get_string_field(value: Column, name: str) -> Column:
    """Return an object's field if it is a JSON string, otherwise null."""
    return read_as(get_field(value, name), StringType())


def read_as(value: Column, data_type: DataType, skip_misfits: bool = False) -> Column:
    """Convert a variant to ``data_type``. Missing, mistyped or out-of-range values are nulled individually.

    Quoted numbers in plain decimal notation are accepted; nothing else is coerced. Decimals round half away from
    zero. Array elements of the wrong type become null, or are dropped if ``skip_misfits`` is set.
    """
    if isinstance(data_type, AtomicType):
        return _convert(value, data_type, skip_misfits)
    return bind_once(
        value.try_cast(to_variant_schema(data_type)),
        lambda unpacked: _convert(unpacked, data_type, skip_misfits),
    )


def _convert(value: Column, data_type: DataType, skip_misfits: bool) -> Column:
    """Convert a value from ``to_variant_schema(data_type)`` to ``data_type``."""
    if isinstance(data_type, StructType):
        fields = [
            _convert(value[f.name], f.dataType, skip_misfits).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    if isinstance(data_type, ArrayType):
        items = transform(
            value, lambda item: _convert(item, data_type.elementType, skip_misfits)
        )
        return F.filter(items, lambda item: item.isNotNull()) if skip_misfits else items
    if isinstance(data_type, VariantType):
        return value

    text = value.try_cast("string")
    if isinstance(data_type, StringType):
        return when(is_string(value), text)
    if isinstance(data_type, BooleanType):
        return when(schema_of_variant(value) == "BOOLEAN", value.try_cast(data_type))
    if isinstance(data_type, TimestampType):
        return parse_iso(text)
    if isinstance(data_type, IntegralType):
        is_integer = is_number(value) & (value.try_cast("double") % 1 == 0)
        return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type)).when(
            is_integer, value.try_cast(data_type)
        )
    if isinstance(data_type, FractionalType):
        is_numeric = is_number(value) | text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z")
        return when(
            is_numeric & (F.abs(text.try_cast("double")) < float("inf")),
            text.try_cast(data_type),
        )
    raise TypeError(f"JSON cannot be read as {data_type.simpleString()}.")


def serialize(value: Column) -> Column:
    """Serialize a struct, map or variant to JSON, writing null fields as ``null``."""
    return to_json(value, {"ignoreNullFields": "false"})
