"""JSON access on parsed payloads.

Payloads are parsed once into Spark's VARIANT type with ``try_parse_json``; bad JSON gives
null instead of failing the task.  Fields are read with ``try_variant_get``, which returns
SQL NULL for a missing key and a variant null for an explicit JSON null, so the two can be
told apart where a rule needs it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stands before a number that was kept as text; Unicode reserves it for such internal use.
MARK = "\ufdd0"
# What lies between two numbers of a JSON text, strings taken whole, and then a number that is a value.
NUMBER = (r"""\G([^"0-9-]*+(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"[^"0-9-]*+)*+)"""
          r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![0-9.eE+-]|[ \t\r\n]*+:)")
NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse(text: Column) -> Column:
    """Payload text to VARIANT, null when it does not parse.

    The parser stops after the first value and ignores the rest.  Inside an array with one more
    element, text after the value makes the whole array invalid or too long.
    """
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit(",0]"))), "$", "array<variant>")
    return F.get(F.get(F.filter(F.array(elements), lambda a: F.size(a) == 2), 0), 0)


def parse_exact(text: Column) -> Column:
    """Like :func:`parse`, with every number kept as it is written (``12.50`` stays ``12.50``).

    VARIANT would keep the value only, so numbers go in as marked text.  The functions below that ask
    for the type or text of a value know the mark; other ways to read a number don't.
    """
    return parse(F.regexp_replace(text, F.lit(NUMBER), F.lit(f'$1"{MARK}$2"')))


def looks_like_object(text: Column) -> Column:
    """True when the text starts, after JSON white space, with ``{``."""
    return text.rlike(r"^[ \t\r\n]*\{")


def json_object(text: Column, parsed: Column) -> Column:
    """The payload parsed and is a JSON object."""
    return parsed.isNotNull() & looks_like_object(text)


def path(*keys: str) -> str:
    """Variant path for a chain of object keys, quoting keys that are not plain names."""
    parts = ["$"]
    for key in keys:
        if key.replace("_", "a").isalnum():
            parts.append(f".{key}")
        else:
            parts.append("['" + key.replace("'", "\\'") + "']")
    return "".join(parts)


def get(v: Column, p: str, type_: str = "variant") -> Column:
    return F.try_variant_get(v, p, type_)


def array_of(v: Column, p: str = "$") -> Column:
    """The JSON array at ``p`` as ARRAY<VARIANT>, null when absent, null or not an array."""
    return F.try_variant_get(v, p, "array<variant>")


def kind(x: Column) -> Column:
    """Type name of a variant value (``STRING``, ``BIGINT``, ``OBJECT<...>``, ``VOID``...)."""
    return F.schema_of_variant(x)


def _is_marked(x: Column) -> Column:
    return F.startswith(F.try_variant_get(x, "$", "string"), F.lit(MARK))


def is_number(x: Column) -> Column:
    return F.coalesce(kind(x).rlike(NUMBER_TYPES) | ((kind(x) == "STRING") & _is_marked(x)), F.lit(False))


def is_string(x: Column) -> Column:
    return F.coalesce((kind(x) == "STRING") & ~_is_marked(x), F.lit(False))


def is_true(x: Column) -> Column:
    """The value is the JSON literal ``true``."""
    return F.coalesce((kind(x) == "BOOLEAN") & F.try_variant_get(x, "$", "boolean"), F.lit(False))


def as_text(x: Column) -> Column:
    """Text form of a value: strings as they are, numbers and booleans as JSON text,
    objects and arrays as JSON, JSON null and missing values as null."""
    text = F.try_variant_get(x, "$", "string")
    return F.when(F.contains(text, F.lit(MARK)), F.regexp_replace(text, f'"{MARK}([^"]*)"|{MARK}', "$1")).otherwise(text)


def number_or_null(x: Column) -> Column:
    """A JSON number as DOUBLE; any other type gives null."""
    return F.when(is_number(x), as_text(x).try_cast("double"))


def whole_or_null(x: Column) -> Column:
    """A number, or the text of one, as BIGINT without its fraction."""
    text = as_text(x)
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").try_cast("bigint"))


def text_or_default(x: Column, default: str = "") -> Column:
    """Sheet-feed text rule: an absent key gives ``default``, an explicit null stays null,
    anything else is its text form."""
    return F.when(x.isNull(), F.lit(default)).otherwise(as_text(x))


def integer_or_null(x: Column) -> Column:
    """A JSON integer as BIGINT; any other type gives null."""
    return F.when(kind(x).isin("TINYINT", "SMALLINT", "INT", "BIGINT"), F.try_variant_get(x, "$", "bigint"))


def boolean_or_null(x: Column) -> Column:
    return F.when(kind(x) == "BOOLEAN", F.try_variant_get(x, "$", "boolean"))


def string_or_null(x: Column) -> Column:
    return F.when(is_string(x), F.try_variant_get(x, "$", "string"))
