"""Typing of CSV field text, with the exact rules of the landing schema.

Spark's own CSV converters trim nothing but accept some inputs the landing rules
reject (non-ASCII digits, for instance), so the rules are spelled out here as
built-in expressions: they stay JVM-side and codegen-friendly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_PATTERN = r"^[+-]?[0-9]+$"


def parse_int32(text: Column) -> Column:
    """Signed ASCII digits within 32 bits, no spaces; anything else is null."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_number(text: Column) -> Column:
    """Signed digits within 64 bits, between spaces or with a zero fraction; else null."""
    digits = F.regexp_extract(text, r"^ *([+-]?[0-9]+)(?:\.0+)? *$", 1)
    return F.when(digits != "", digits.try_cast("long"))


def parse_bool(text: Column) -> Column:
    """``true`` or ``false`` in any case; anything else is null."""
    low = F.lower(text)
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def parse_as(text: Column, data_type: T.DataType) -> Column:
    """Type one field's text by the landing rules for ``data_type``."""
    if isinstance(data_type, T.IntegerType):
        return parse_int32(text)
    if isinstance(data_type, T.BooleanType):
        return parse_bool(text)
    if isinstance(data_type, T.StringType):
        return text
    raise TypeError(f"no landing rule for {data_type.simpleString()}")


def is_bad_field(text: Column, data_type: T.DataType) -> Column:
    """True when a present, non-empty field does not parse as ``data_type``."""
    return text.isNotNull() & (text != "") & parse_as(text, data_type).isNull()
