"""Strict typing of JSON message fields.

A message body is parsed once with ``try_parse_json`` into a variant: null
means the text is not JSON at all (empty, truncated, markup, a byte-order
mark).  Fields are then read from the variant with their JSON type checked
by ``schema_of_variant``, so a station name must be a JSON *string* and a
measure a JSON *integer*; text such as ``"12"`` or a fraction is not
silently converted.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant's name for every JSON integer.
_INTEGER_TYPE = "BIGINT"


# Options under which ``from_json`` takes standard JSON only.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_one_value(text: Column) -> Column:
    """True when nothing follows the first JSON value of the text.

    Spark's parsers stop after that value.  Inside an array with one more
    element, other text is an error and a second value changes the length.
    Text that closes the array itself must also leave a field after it readable.
    """
    length = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    after = F.get_json_object(F.concat(F.lit('{"v":'), text, F.lit(',"w":0}')), "$.w")
    return F.coalesce((length == 2) & (~text.contains("]") | F.coalesce(after == "0", F.lit(False))), F.lit(False))


def parse_json(text: Column) -> Column:
    """The JSON text as a variant, null when it is not valid JSON as a whole."""
    return F.when(is_one_value(text), F.try_parse_json(text))


def field(doc: Column, name: str) -> Column:
    """Top-level field ``name`` of a variant object (null when absent)."""
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(doc, f"$['{escaped}']", "variant")


def is_object(doc: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))


def is_json_string(value: Column) -> Column:
    """True when a variant holds a JSON string (not null, not a number)."""
    return F.coalesce(F.schema_of_variant(value) == F.lit("STRING"), F.lit(False))


def json_string(value: Column) -> Column:
    """The decoded text of a variant when it is a JSON string, else null."""
    return F.when(is_json_string(value), F.variant_get(value, "$", "string"))


def json_int(value: Column) -> Column:
    """A variant JSON integer within the 32-bit range, else null."""
    return F.when(
        F.schema_of_variant(value) == F.lit(_INTEGER_TYPE), F.try_variant_get(value, "$", "int")
    )


def json_long(value: Column) -> Column:
    """A variant JSON integer within the 64-bit range, else null."""
    return F.when(
        F.schema_of_variant(value) == F.lit(_INTEGER_TYPE), F.try_variant_get(value, "$", "bigint")
    )
