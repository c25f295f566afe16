"""Lenient coercion of JSON field values, as Column expressions.

A payload is parsed once into a Spark VARIANT, which keeps the JSON type of
every value. These helpers turn one field of that variant into a typed
column the way producers' messages are meant to be read:

* text fields: a string is kept exactly (after unescaping); a number or
  boolean becomes its JSON text, digit by digit as sent; an object or array its compact JSON text.
* numeric fields: numbers as is; numeric strings (including "NaN") parsed;
  true 1.0, false 0.0; anything else the default.
* epoch-millisecond fields: integers as is; fractions truncated toward zero;
  digit strings parsed; any other string 0; booleans 1 or 0.

All of it stays in the JVM: no Python UDF is involved.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Representable range of a Spark timestamp (years 1 to 9999), in epoch milliseconds.
MIN_EPOCH_MS = -62135596800000
MAX_EPOCH_MS = 253402300799999


def object_fields(array: Column, names: list[str]) -> Column:
    """For each value of a variant array a struct of its fields ``names`` as variants, NULL for a value that is no object.

    A field that is absent is SQL NULL.
    """
    return F.try_variant_get(array, "$", f"array<struct<{', '.join(f'{name}: variant' for name in names)}>>")


def variant_kind(schema: Column) -> Column:
    """JSON kind of a variant value, by its ``schema_of_variant``: string, number, boolean, null, object, array.

    SQL NULL when the field is absent.
    """
    return (
        F.when(schema.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def is_present(kind: Column) -> Column:
    """True when the field exists and is not JSON null."""
    return kind.isNotNull() & (kind != "null")


#: Text up to and including the next number outside strings, from where the last match ended.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?[0-9][0-9.eE+-]*+)'
#: A code point that Unicode reserves for use inside programs, so texts don't hold it.
_MARK = "\ufdd0"


def json_text(payload: Column, name: str) -> Column:
    """Compact JSON text of top-level field ``name`` with its numbers as sent.

    JSON parsers rewrite numbers (1.50 to 1.5), so numbers are read as marked strings.
    """
    marked = F.regexp_replace(payload, _NEXT_NUMBER, f'$1"{_MARK}$2{_MARK}"')
    return F.regexp_replace(F.from_json(marked, f"`{name}` string")[name], f'"?{_MARK}"?', "")


def coerce_text(value: Column, kind: Column, payload: Column, name: str) -> Column:
    """Text field: strings as is, scalars as JSON text, nested values as compact JSON.

    Nested values are re-read from the payload so their members keep the order
    in which the producer wrote them.
    """
    return (
        F.when(kind.isin("object", "array", "number"), json_text(payload, name))
        .when(is_present(kind), F.try_variant_get(value, "$", "string"))
        .otherwise(F.lit(None).cast("string"))
    )


def coerce_double(value: Column, kind: Column, default: float = 0.0) -> Column:
    """Numeric field with the lenient rules; absent, null or unusable gives ``default``.

    Java's notations for literals ("12.5d", "0x1p3") are not numbers here.
    """
    literal = F.try_variant_get(value, "$", "string").rlike(r"[xX]|[0-9.][dDfF]\s*$")
    return (
        F.when((kind == "string") & literal, F.lit(default))
        .when(kind.isin("number", "string", "boolean"),
               F.coalesce(F.try_variant_get(value, "$", "double"), F.lit(default)))
        .otherwise(F.lit(default))
    )


def coerce_epoch_ms(value: Column, kind: Column) -> Column:
    """Epoch milliseconds of a timestamp field; NULL when absent, JSON null or unrepresentable."""
    text = F.try_variant_get(value, "$", "string")
    as_long = F.try_variant_get(value, "$", "bigint")
    return (
        F.when(kind == "number", as_long)
        .when(kind == "string",
              F.when(text.rlike("^[0-9]+$"), text.try_cast("bigint"))
              .otherwise(F.lit(0).cast("bigint")))
        .when(kind == "boolean", F.when(F.try_variant_get(value, "$", "boolean"), F.lit(1)).otherwise(F.lit(0)).cast("bigint"))
        .when(kind.isin("object", "array"), F.lit(0).cast("bigint"))
        .otherwise(F.lit(None).cast("bigint"))
    )


def epoch_ms_in_range(ms: Column) -> Column:
    return ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS)


def epoch_ms_to_timestamp(ms: Column) -> Column:
    """Timestamp from epoch milliseconds; NULL outside years 1 to 9999."""
    return F.when(epoch_ms_in_range(ms), F.timestamp_millis(ms))


def timestamp_to_epoch_ms(ts: Column) -> Column:
    return F.unix_millis(ts)


def truncate_to_second(ts: Column) -> Column:
    """Stored tables keep whole seconds."""
    return F.date_trunc("second", ts)
