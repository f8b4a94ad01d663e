"""RFC 4180 record text to fields, using Spark's built-in ``from_csv``.

``from_csv`` runs the same parser as the CSV data source, JVM-side.  With the
escape character set to the quote, a doubled quote inside a quoted field is a
literal quote, as RFC 4180 says; a record whose quoted field holds a line break
parses as one record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Options for RFC 4180 text: comma, double quote, quote escapes itself, no trimming,
# empty fields read as null.
RFC4180_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
# The parser holds room for this many fields; its own default fails wider records.
DEFAULT_FIELDS = 20_480
WIDEST_RECORD = 1 << 23


def split_fields(text: Column, names: list[str]) -> Column:
    """Parse one record into a struct of string fields bound by position.

    Missing fields and empty fields are null; fields past ``len(names)`` are dropped.
    """
    ddl = ", ".join(f"`{n}` string" for n in names)
    wide = RFC4180_OPTIONS | {"maxColumns": str(WIDEST_RECORD)}
    # Only a long record can be wide, so the parser with more room is made when one comes.
    return F.when(F.length(text) >= DEFAULT_FIELDS - 1, F.from_csv(text, ddl, wide)).otherwise(
        F.from_csv(text, ddl, RFC4180_OPTIONS)
    )


# One field after its comma: quoted text and what follows it, or unquoted text.
_FIELD = r',(?:"(?:[^"]++|"")*+(?:"[^,]*+|\z)|[^,]*+)'
_QUOTED = r'^,"((?:[^"]++|"")*+)"?([^,]*)$'


def all_fields(text: Column) -> Column:
    """Every field of one record as an array of strings, however many there are."""
    parts = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(0))

    def value(part: Column) -> Column:
        quoted = F.concat(
            F.replace(F.regexp_extract(part, _QUOTED, 1), F.lit('""'), F.lit('"')), F.regexp_extract(part, _QUOTED, 2)
        )
        return F.when(part.startswith(',"'), quoted).otherwise(F.substring(part, 2, 1 << 30))

    return F.transform(parts, value)


def field_count(text: Column) -> Column:
    """Number of fields of one record: commas outside quoted fields, plus one.

    Only a quote that opens a field starts a quoted section (a doubled quote inside
    it is a literal quote); a quote inside an unquoted field is a plain character.
    """
    unquoted = F.regexp_replace(text, r'(^|,)"(?:[^"]++|"")*+("|$)', "$1")
    return F.size(F.split(unquoted, ",", -1))


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return (CRLF files)."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def strip_bom(line: Column) -> Column:
    """The line without a leading byte-order mark."""
    return F.when(line.startswith("\ufeff"), line.substr(F.lit(2), F.length(line))).otherwise(line)
