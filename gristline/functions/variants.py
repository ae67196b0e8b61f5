"""Strict conversion of JSON variants to a declared type, without implicit type coercion."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    forall,
    is_variant_null,
    schema_of_variant,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from gristline.functions.arrays import let
from gristline.functions.columns import parse_decimal
from gristline.functions.times import YEAR_PATTERN


def strict_cast(variant: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, returning null on a type mismatch at any nesting level.

    Numbers may be quoted. Object fields not in the schema are ignored. Missing or null fields
    become null, or an empty array for array fields.
    """
    if isinstance(data_type, StructType):
        return _cast_object(variant, data_type)
    if isinstance(data_type, ArrayType):
        return _cast_array(variant, data_type.elementType)
    return _cast_scalar(variant, data_type)


def _cast_object(variant: Column, schema: StructType) -> Column:
    def cast_fields(fields: Column) -> Column:
        values = [strict_cast(fields[f.name], f.dataType).alias(f.name) for f in schema]
        return let(struct(*values), lambda typed: validate_record(fields, typed))

    def validate_record(fields: Column, typed: Column) -> Column:
        checks = [
            typed[name].isNotNull()
            | fields[name].isNull()
            | is_variant_null(fields[name])
            for name in schema.names
        ]
        record = struct(
            *[_default_to_empty_array(typed[field.name], field) for field in schema]
        )
        return when(reduce(Column.__and__, checks, fields.isNotNull()), record)

    variant_fields = ", ".join(f"`{name}`: variant" for name in schema.names)
    return let(variant.try_cast(f"struct<{variant_fields}>"), cast_fields)


def _default_to_empty_array(value: Column, field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType):
        value = coalesce(value, array().cast(field.dataType))
    return value.alias(field.name)


def _cast_array(variant: Column, element_type: DataType) -> Column:
    elements = variant.try_cast("array<variant>")
    return let(
        transform(elements, lambda element: strict_cast(element, element_type)),
        lambda values: when(forall(values, lambda value: value.isNotNull()), values),
    )


def _cast_scalar(variant: Column, data_type: DataType) -> Column:
    src_type = schema_of_variant(variant)
    text = variant.try_cast("string")
    if isinstance(data_type, StringType):
        return when(src_type == "STRING", text)
    if isinstance(data_type, LongType):
        is_integer = (src_type == "BIGINT") | (
            (src_type == "STRING") & text.rlike(r"\A[0-9]+\z")
        )
        return when(is_integer, variant.try_cast("bigint"))
    if isinstance(data_type, DateType):
        is_date = text.rlike(rf"\A{YEAR_PATTERN}-[0-9]{{2}}-[0-9]{{2}}\z")
        return when(is_date, text.try_cast("date"))
    if isinstance(data_type, DoubleType):
        return parse_decimal(text)
    if isinstance(data_type, BooleanType):
        return when(src_type == "BOOLEAN", text == "true")
    raise ValueError(f"A JSON field can't be declared as {data_type.simpleString()}")
