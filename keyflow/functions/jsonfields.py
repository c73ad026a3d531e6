"""Field rules for decoding JSON payloads with fixed schemas.

Payloads are parsed once with ``from_json`` against a "raw" schema: integer
fields are captured as their JSON text; text and time fields, and the elements of
lists, as VARIANT so that their JSON type stays visible.  The rules below then turn each raw field into
its typed value and flag fields that break the rules:

* integer fields take a JSON integer or a string holding a decimal integer;
* text fields take a string, or a number written as its decimal text;
* time fields take ISO-8601 text with a zone, or a JSON integer of epoch ms;
* lists of text take strings only;
* a missing field or JSON null gives null; anything else rejects the record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER_TEXT = r"^-?[0-9]+$"
# ISO-8601 date-time with a zone (Z or an offset); seconds and fraction optional.
_ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"
                r"(:[0-9]{2}(\.[0-9]{1,9})?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)$")


def raw_type(field: T.DataType) -> T.DataType:
    """The type a field is captured as before the rules are applied."""
    if isinstance(field, T.StructType):
        return T.StructType([T.StructField(f.name, raw_type(f.dataType)) for f in field.fields])
    if isinstance(field, (T.StringType, T.TimestampType)):
        return T.VariantType()
    if isinstance(field, T.ArrayType):
        return T.ArrayType(T.VariantType())
    return T.StringType()


def raw_schema(schema: T.StructType, corrupt_column: str = "_corrupt_record") -> T.StructType:
    """The capture schema for a payload schema, with a column for malformed input."""
    fields = [T.StructField(f.name, raw_type(f.dataType)) for f in schema.fields]
    return T.StructType(fields + [T.StructField(corrupt_column, T.StringType())])


def parse_raw(text: Column, schema: T.StructType) -> Column:
    """Parse JSON text against the capture schema of ``schema``."""
    return F.from_json(text, raw_schema(schema), {"mode": "PERMISSIVE", "allowSingleQuotes": "false",
                                                 "columnNameOfCorruptRecord": "_corrupt_record"})


def long_field(raw: Column) -> tuple[Column, Column]:
    """(value, bad) for an integer field captured as text."""
    value = F.when(raw.rlike(_INTEGER_TEXT), raw.try_cast("long"))
    bad = raw.isNotNull() & value.isNull()
    return value, bad


def text_field(raw: Column) -> tuple[Column, Column]:
    """(value, bad) for a text field captured as VARIANT."""
    kind = F.schema_of_variant(raw)
    number = kind.isin("BIGINT", "DOUBLE") | kind.startswith("DECIMAL")
    return F.try_variant_get(raw, "$", "string"), raw.isNotNull() & ~(kind.isin("STRING", "VOID") | number)


def time_field(raw: Column) -> tuple[Column, Column]:
    """(value, bad) for a time field captured as VARIANT."""
    kind, text = F.schema_of_variant(raw), F.try_variant_get(raw, "$", "string")
    value = (F.when(kind == "BIGINT", F.timestamp_millis(F.try_variant_get(raw, "$", "long")))
              .when((kind == "STRING") & text.rlike(_ISO_INSTANT), F.try_to_timestamp(text)))
    return value, raw.isNotNull() & value.isNull() & (kind != "VOID")


def text_list(raw: Column) -> tuple[Column, Column]:
    """(value, bad) for a list of text captured as VARIANT elements."""
    value = F.transform(raw, lambda x: F.try_variant_get(x, "$", "string"))
    bad = F.exists(raw, lambda x: x.isNotNull() & ~F.schema_of_variant(x).isin("STRING", "VOID"))
    return value, F.coalesce(bad, F.lit(False))


def is_one_value(text: Column) -> Column:
    """Whether the whole text is a single JSON value, with nothing after it.

    The text stands in a list before its own hash, which it cannot contain. Only if it is one value is the hash the second element.
    """
    mark = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]'))
    return F.coalesce(F.get_json_object(listed, "$[1]") == mark, F.lit(False))


def typed_fields(raw: Column, schema: T.StructType,
                 zero_if_null: tuple[str, ...] = ()) -> tuple[list[Column], Column]:
    """Apply the field rules to every field of a parsed struct.

    Returns the typed columns (named after the fields) and one ``bad`` flag
    that is true when any field broke its rule.  Fields listed in
    ``zero_if_null`` read as 0 when missing or null.
    """
    cols, bads = [], []
    for f in schema.fields:
        sub = raw[f.name]
        dt = f.dataType
        if isinstance(dt, T.StructType):
            inner_cols, inner_bad = typed_fields(sub, dt, zero_if_null)
            value = F.when(sub.isNotNull(), F.struct(*inner_cols))
            bad = sub.isNotNull() & inner_bad
        elif isinstance(dt, T.LongType):
            value, bad = long_field(sub)
            if f.name in zero_if_null:
                value = F.coalesce(value, F.lit(0).cast("long"))
        elif isinstance(dt, T.StringType):
            value, bad = text_field(sub)
        elif isinstance(dt, T.TimestampType):
            value, bad = time_field(sub)
        elif isinstance(dt, T.ArrayType):
            value, bad = text_list(sub)
        else:
            raise TypeError(f"unsupported field type {dt}")
        cols.append(value.alias(f.name))
        if bad is not None:
            bads.append(bad)
    any_bad = F.coalesce(F.greatest(*bads), F.lit(False)) if len(bads) > 1 else F.coalesce(bads[0], F.lit(False))
    return cols, any_bad
