"""Column expressions that turn delimited text lines into fields.

They let Spark parse CSV that is already loaded as lines (one row per line),
with every rule explicit: where fields split, how quotes are removed, which
token means null and what counts as an integer.  All are built-in
expressions, evaluated inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field after a comma: runs of characters other than commas and quotes, or
# quoted stretches; an unclosed quote runs to the end of the line.  Possessive
# quantifiers keep the match linear and free of deep backtracking.
_FIELD_AFTER_COMMA = ',((?:[^,"]++|"[^"]*+"|"[^"]*+$)*+)'


def strip_cr(value: Column) -> Column:
    """Remove one trailing carriage return, as left by CRLF line endings."""
    return F.regexp_replace(value, "\r\\z", "")


def split_fields(value: Column) -> Column:
    """Split a line at commas outside double quotes into an array of raw fields.

    Quoting toggles at every double quote, so a comma is outside quotes when
    an even number of quotes precede it.  Each field is matched after a
    leading comma, so empty fields and a trailing empty field are kept.  Lines
    without a quote, the usual case, take a plain split.
    """
    quoted = F.regexp_extract_all(F.concat(F.lit(","), value), F.lit(_FIELD_AFTER_COMMA), F.lit(1))
    return F.when(value.contains('"'), quoted).otherwise(F.split(value, ",", -1))


def unquote(field: Column, unescape_doubled: bool) -> Column:
    """Remove the quotes around a field wholly inside double quotes.

    With ``unescape_doubled`` a doubled quote inside becomes one quote, as in
    RFC 4180 CSV.  Other text is kept exactly, spaces and case included.
    """
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.substring(field, F.lit(2), F.length(field) - 2)
    if unescape_doubled:
        inner = F.replace(inner, F.lit('""'), F.lit('"'))
    return F.when(quoted, inner).otherwise(field)


def int32_or_null(field: Column) -> Column:
    """The field's 32-bit integer when it is an optional minus and digits, else null."""
    return F.when(field.rlike("^-?[0-9]+\\z"), field.try_cast("int"))


def null_if_token(field: Column, token: str | None) -> Column:
    """Null for the source's null token (and for an empty field); else the field."""
    empty = field == F.lit("")
    if token is None:
        return F.when(~empty, field)
    return F.when(~(empty | (field == F.lit(token))), field)
