"""Typed access to JSON payload fields, kept inside the JVM.

Payloads are parsed once into Spark's VARIANT type, which records the JSON
type of every value.  That is what lets the decoders tell a number from a
numeric string, an absent field from an explicit ``null``, and an object from
an array or a bare literal, without a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

# Payload date text: yyyy-MM-dd'T'HH:mm:ss.SSS followed by Z, +hhmm/-hhmm or +hh:mm/-hh:mm.
DATE_TEXT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}(Z|[+-]\d{4}|[+-]\d{2}:\d{2})$"


def object_fields(parsed: Column, fields: list[str]) -> Column:
    """A parsed JSON value as a struct of VARIANT fields.

    The result is null when the value is not a JSON object (arrays, strings,
    numbers and the literal ``null`` included).  A field that is absent is a
    null struct member; an explicit JSON ``null`` is a variant null.  Unknown
    fields are ignored.
    """
    struct_type = "struct<" + ", ".join(f"`{name}` variant" for name in fields) + ">"
    return F.try_variant_get(parsed, "$", struct_type)


def is_missing(field: Column) -> Column:
    """True when a VARIANT field is absent or JSON ``null``."""
    return field.isNull() | F.is_variant_null(field)


def json_type(field: Column) -> Column:
    """The JSON type name of a present field: STRING, BIGINT, DECIMAL(p,s), DOUBLE, BOOLEAN, ..."""
    return F.when(~is_missing(field), F.schema_of_variant(field))


def field_text(field: Column) -> Column:
    """A field as text (numbers as their digits); null when absent or null."""
    return F.try_variant_get(field, "$", "string")


def field_number(field: Column) -> Column:
    """A JSON number or numeric string as a double; null when it is neither."""
    return F.try_variant_get(field, "$", "double")


def not_finite_number(value: Column, kind: Column) -> Column:
    """True when a present field's numeric value is unusable (not a number, NaN, infinite, boolean)."""
    return (value.isNull() | F.isnan(value) | (F.abs(value) == F.lit(float("inf")))
            | (kind == F.lit("BOOLEAN")))


def not_int32(value: Column) -> Column:
    """True when a finite value is not a whole number in the 32-bit range."""
    return (value != F.floor(value)) | (value < F.lit(INT_MIN)) | (value > F.lit(INT_MAX))


def date_text_instant(text: Column) -> Column:
    """Parse payload date text into an instant; null unless the layout is exact.

    ``Z`` and ``+hhmm`` zones are normalised to ``+hh:mm`` so one pattern
    covers the three accepted zone spellings.
    """
    normalised = F.regexp_replace(
        F.regexp_replace(text, r"Z$", "+00:00"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    parsed = F.try_to_timestamp(normalised, F.lit("yyyy-MM-dd'T'HH:mm:ss.SSSXXX"))
    return F.when(text.rlike(DATE_TEXT_PATTERN), parsed)
