"""Text column expressions: white space, number syntax and quote-aware CSV fields.

All are built-in Spark expressions, so they run inside whole-stage code generation
with no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as white space when trimming: every character Python's
# ``str.isspace`` accepts (all of them lie below U+3001), so trimming matches ``strip()``.
WHITE_SPACE = "".join(ch for ch in map(chr, range(0x3001)) if ch.isspace())

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# One CSV field with the comma before it: either a quoted field, in which a quote is
# written as two quotes, or a run of characters other than a comma. The line gets a
# leading comma, so every field, the first and empty ones included, is one non-empty match.
# Possessive repeats keep the match flat, however long a field is.
_CSV_FIELD = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (a built-in trim over a character set).

    Most values have none, so the trim runs only when the first or last character is
    white space; the check looks at two characters instead of searching the whole set.
    """
    ws = list(WHITE_SPACE)
    edged = F.substring(c, 1, 1).isin(*ws) | F.substring(c, -1, 1).isin(*ws)
    return F.when(edged, F.trim(c, F.lit(WHITE_SPACE))).otherwise(c)


def is_blank(c: Column) -> Column:
    return strip_ws(c) == ""


def to_long(c: Column) -> Column:
    """Integer text (optional sign, ASCII digits only) as a long; anything else is null.

    Spark's checked cast accepts exactly that (it rejects fractions, exponents and other
    digits), so no pattern test is needed; blanks around the text must be trimmed first.
    """
    return c.try_cast("long")


def to_int(c: Column) -> Column:
    return c.try_cast("int")


def to_decimal(c: Column, precision: int = 38, scale: int = 6) -> Column:
    """Plain decimal text (no exponent) as an exact decimal; anything else is null."""
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def drop_trailing_cr(c: Column) -> Column:
    """Remove one trailing carriage return."""
    return F.regexp_replace(c, "\r$", "")


def comma_fields(line: Column) -> Column:
    """Split on every comma, ignoring quotes; each field trimmed of white space."""
    return F.transform(F.split(line, ","), strip_ws)


def trimmed(parts: Column, i: int) -> Column:
    """Zero-based element ``i`` of a split line, trimmed; null when the line is shorter.
    Picking the fields a parser needs keeps the work in generated code, unlike a
    higher-order function over every field."""
    return strip_ws(F.get(parts, i))


def csv_parts(line: Column) -> Column:
    """The raw (still quoted) CSV fields of a line, quote-aware (RFC 4180 quoting)."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), 1)


def unquote(f: Column) -> Column:
    """A raw CSV field as its value: a quoted field loses its outer quotes and has doubled
    quotes undone; an unquoted empty field is null, a quoted empty field is ``""``."""
    quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    return F.when(quoted, inner).when(f == "", F.lit(None).cast("string")).otherwise(f)


def csv_field(parts: Column, i: int) -> Column:
    """Value of zero-based CSV field ``i`` of ``csv_parts``, or null when absent."""
    return unquote(F.get(parts, i))


def csv_fields(line: Column) -> Column:
    """All quote-aware CSV field values of a line, as an array."""
    return F.transform(csv_parts(line), unquote)


def field(fields: Column, i: int) -> Column:
    """Zero-based field ``i``, or null when the line is shorter."""
    return F.get(fields, i)
