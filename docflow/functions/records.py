"""Validation of JSON text against a record schema. Types are not coerced, and nulls are always invalid."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    map_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from docflow.functions import json
from docflow.functions.evaluation import bind_once


@dataclass(frozen=True)
class RecordSchema:
    """Schema that a structured response must conform to. Extra fields are ignored.

    ``fields`` is a Spark DDL string, and every field is required. ``patterns`` maps top-level string fields to
    regexes they must fully match. ``empty_when`` makes an array field optional, defaulting to empty, when another
    field has a given value.
    """

    fields: str
    patterns: Mapping[str, str] = field(default_factory=dict)
    empty_when: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def struct(self) -> StructType:
        """The ``StructType`` of a valid record."""
        return StructType.fromDDL(self.fields)

    def failure(self, text: Column) -> Column:
        """Return the failure reason: ``not_object``, the name of the first invalid field, or null if valid."""
        return bind_once(json.parse_object(text), self._failure)

    def read(self, text: Column) -> Column:
        """Parse already validated text into a typed record."""
        return bind_once(try_parse_json(text), self._record)

    def check(self, text: Column) -> Column:
        """Parse the text once and return a struct of the ``failure`` reason and, if valid, the typed ``record``."""

        def validate(value: Column) -> Column:
            return bind_once(
                self._failure(value),
                lambda reason: F.struct(
                    reason.alias("failure"),
                    when(reason.isNull(), self._record(value)).alias("record"),
                ),
            )

        return bind_once(json.parse_object(text), validate)

    def _failure(self, value: Column) -> Column:
        reason = when(value.isNull(), "not_object")
        for schema_field in self.struct:
            field_value = json.get_field(value, schema_field.name)
            is_valid = bind_once(
                field_value.try_cast(json.to_variant_schema(schema_field.dataType)),
                partial(_matches_type, data_type=schema_field.dataType),
            )
            if schema_field.name in self.patterns:
                is_valid = is_valid & field_value.try_cast("string").rlike(
                    rf"\A(?:{self.patterns[schema_field.name]})\z"
                )
            if schema_field.name in self.empty_when:
                condition_field, condition_value = self.empty_when[schema_field.name]
                is_valid = is_valid | (
                    field_value.isNull()
                    & json.get_string_field(value, condition_field).eqNullSafe(
                        condition_value
                    )
                )
            reason = reason.when(~is_valid, schema_field.name)
        return reason

    def _record(self, value: Column) -> Column:
        def apply_defaults(record: Column) -> Column:
            for name in self.empty_when:
                record = record.withField(name, coalesce(record[name], array()))
            return record

        return bind_once(value.try_cast(self.struct), apply_defaults)


def _matches_type(value: Column, data_type: DataType) -> Column:
    """Check whether a value cast to ``to_variant_schema(data_type)`` conforms to ``data_type``. Never returns null."""
    if isinstance(data_type, StructType):
        is_valid = reduce(
            and_,
            [_matches_type(value[f.name], f.dataType) for f in data_type],
            value.isNotNull(),
        )
    elif isinstance(data_type, ArrayType):
        is_valid = forall(
            value, lambda item: _matches_type(item, data_type.elementType)
        )
    elif isinstance(data_type, MapType):
        is_valid = forall(
            map_values(value), lambda item: _matches_type(item, data_type.valueType)
        )
    elif isinstance(data_type, NumericType):
        is_valid = json.is_number(value) & json.read_as(value, data_type).isNotNull()
    elif isinstance(data_type, StringType):
        is_valid = json.is_string(value)
    else:
        is_valid = json.read_as(value, data_type).isNotNull()
    return is_valid.eqNullSafe(True)
