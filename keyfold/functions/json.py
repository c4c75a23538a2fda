"""Lenient JSON field access for schemaless payloads.

Payloads are parsed once into a VARIANT (``try_parse_json``); fields are then
looked up by name, so field order and extra fields do not matter.  The helpers
tell apart an absent field (SQL null from the lookup) from a JSON ``null``
(a variant null), and coerce values the way a lenient JSON tree reader does:
numbers as numbers, numeric strings parsed, ``true``/``false`` as 1/0, and
anything else as 0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_object(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``: the VARIANT of the JSON object in column ``text``, or null
    when the text is anything else. Read its fields with ``field``.

    A valid JSON text is an object exactly when its first non-blank character
    is ``{``; testing that is far cheaper than inspecting the parsed value.
    Spark's parser stops at the end of the first value, so the text is parsed
    as the first element of an array whose second one is the text's own hash:
    the hash is found in its place only if nothing but the object precedes it.

    A field name may repeat; its last value counts. Spark reads that choice from
    the session, again each time it rewrites the plan, so this function sets it
    there (``spark.sql.variant.allowDuplicateKeys``) and leaves it set.
    """
    rows.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), F.col(text), F.lit(","), mark.cast("string"), F.lit("]")))
    rows = rows.withColumn(name, F.when(F.col(text).rlike(r"^[ \t\r\n]*\{"), pair))
    return rows.withColumn(name, F.when(F.try_variant_get(name, "$[1]", "bigint") == mark, F.col(name)))


def field(obj: Column, name: str) -> Column:
    """The field ``name`` of an object from ``with_object`` as a VARIANT; SQL null if absent."""
    return F.variant_get(obj, f"$[0].{name}", "variant")


def has_field(obj: Column, name: str) -> Column:
    """True when the object has the field (even with a JSON null value)."""
    return field(obj, name).isNotNull()


def as_double(value: Column) -> Column:
    """A VARIANT value as a double, leniently: numbers as they are, numeric
    strings parsed (``"NaN"`` gives NaN), booleans as 1.0/0.0, and JSON null,
    other text, arrays and objects as 0.0."""
    return F.coalesce(F.try_variant_get(value, "$", "double"), F.lit(0.0))


def as_text(value: Column) -> Column:
    """A VARIANT value as text; null for JSON null or an absent field."""
    return F.try_variant_get(value, "$", "string")


def as_long(value: Column) -> Column:
    """A VARIANT value as a whole number (decimals truncated), else null."""
    return F.try_variant_get(value, "$", "bigint")
