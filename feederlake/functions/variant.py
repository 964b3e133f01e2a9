"""Lenient readers for semi-structured JSON payloads held as Spark VARIANT values.

Devices send numbers as JSON numbers, as text, as booleans or not at all.  The
helpers here turn one variant path into a typed column with the rules the ingest
applies everywhere:

* number rule: a finite JSON number, or text that trims to a decimal number, is
  its value; ``true`` is 1 and ``false`` 0; null, absent, blank, hex, NaN,
  Infinity or any other text is NULL;
* flag rule: text is 1 only if it trims to ``true`` (any case); numbers and
  booleans are 1 when non-zero / true; everything else is 0;
* truthiness: absent, null, ``false``, 0 and empty text count as "not given".

All of them are built from ``try_variant_get``/``to_json``, and all but ``numbers``
stay inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction, optional exponent.
DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
# The JSON forms of values that count as not given.
NOT_GIVEN = r'^(""|false|null|-?0(\.0*)?)$'
# The JSON forms that set a flag: the text "true", or anything given that isn't text.
SET_FLAG = r'^((?i:" *true *")$|(?!"|(false|null|-?0(\.0*)?)$))'


def path(key: str) -> str:
    """Variant path for one object key; keys with spaces use bracket syntax."""
    if key.replace("_", "").isalnum():
        return f"$.{key}"
    return '$["' + key.replace('"', '\\"') + '"]'


def get(v: Column, key: str) -> Column:
    """The sub-variant at ``key`` (SQL NULL when absent, variant null when JSON null)."""
    return F.try_variant_get(v, path(key), "variant")


def _field(key: str) -> str:
    """The struct field of a key.  Unlike JSON, Spark ignores the case of field names."""
    return re.sub("([A-Z])", r"^\1", key)


def members(v: Column, keys: list[str]) -> Column:
    """A struct of the object's members ``keys``, found in one pass; NULL unless ``v`` is an object."""
    def struct(names: list[str]) -> str:
        return "struct<" + ",".join(f"`{name}`:variant" for name in names) + ">"

    return F.try_variant_get(v, "$", struct(keys)).cast(struct([_field(key) for key in keys]))


def member(of: Column, key: str) -> Column:
    """One member of ``members``."""
    return of[_field(key)]


def as_text(v: Column) -> Column:
    """Scalar as text (strings unquoted, numbers in decimal form); objects as JSON."""
    return F.try_variant_get(v, "$", "string")


def is_object(v: Column) -> Column:
    """True when the value is a JSON object (an empty one included)."""
    return members(v, ["__probe"]).isNotNull()


def as_array(v: Column, key: str | None = None) -> Column:
    """The value, or its member ``key``, as array<variant> when it is a JSON array, else NULL."""
    return F.try_variant_get(v, "$" if key is None else path(key), "array<variant>")


def is_array(v: Column) -> Column:
    return as_array(v).isNotNull()


def is_container(v: Column) -> Column:
    return is_object(v) | is_array(v)


def truthy(v: Column) -> Column:
    """JavaScript-style truthiness of a variant value.  Serialises it, so ask
    ``is_container`` first where it may be large."""
    return F.coalesce(~F.to_json(v).rlike(NOT_GIVEN), F.lit(False))


def first_present(*vals: Column) -> Column:
    """First value that is neither absent nor JSON null (JavaScript ``a ?? b``)."""
    return F.coalesce(*[F.when(~F.is_variant_null(val), val) for val in vals])


def first_given(*vals: Column) -> Column:
    """First truthy value (JavaScript ``a || b``), NULL when there is none."""
    return F.coalesce(*[F.when(truthy(val), val) for val in vals])


def given_text(v: Column) -> Column:
    """The value as text when truthy (strings as sent, numbers in decimal form)."""
    return F.when(truthy(v), as_text(v))


def _number(text: Column, untexted: Column) -> Column:
    """The number that ``text`` writes; where it says true or false, ``untexted``, the value cast from
    its JSON form, which tells a boolean from text."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT), F.when(F.abs(value) < float("inf"), value)) \
        .when(text.isin("true", "false"), untexted)


def number(v: Column) -> Column:
    """One value by the number rule."""
    return _number(as_text(v), F.try_variant_get(v, "$", "double"))


def numbers(v: Column, keys: Column) -> Column:
    """The members ``keys`` (an array) of the object ``v`` by the number rule, as an array.

    One small rule runs over all of them: written out per member, it makes methods that are
    too long for the JVM to compile.  The outer array holds the object's texts, read once."""
    def rule(text: Column, place: Column) -> Column:
        return _number(text, F.try_variant_get(v, "$", "map<string,double>")[F.get(keys, place)])

    texts = F.array(F.try_variant_get(v, "$", "map<string,string>"))
    return F.get(F.transform(texts, lambda of: F.transform(F.transform(keys, lambda key: of[key]), rule)), F.lit(0))


def flag(v: Column) -> Column:
    """One value by the flag rule."""
    return F.coalesce(F.to_json(v).rlike(SET_FLAG), F.lit(False)).cast("int")
