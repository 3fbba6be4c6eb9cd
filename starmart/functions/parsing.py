"""Lenient parsing of dirty text into typed values.

Spark runs with ANSI mode on, where ``cast`` fails the whole job on one bad
value. Dirty inputs must instead become null and keep their row, so these
helpers guard every conversion with a pattern test or a ``try_*`` function.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType

# Leading or trailing white space in the Unicode sense: tabs, no-break spaces
# and the other separators that ``trim`` leaves behind.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A decimal number; type suffixes, hexadecimal digits and words such as "inf" are not part of one.
_NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Nothing may follow, not even a line break, which a cast would ignore.
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DATETIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_unicode(c: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), _EDGE_SPACE, "")


def nan_to_null(c: Column | str) -> Column:
    """Treat a floating NaN as missing, like null."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def parse_number(c: Column | str, to: DataType = DoubleType()) -> Column:
    """Read text stripped of white space as a number of type ``to``.

    Anything that is not a number of that type (``1,200``, ``~200``, an empty
    string, a fraction for an integer type) gives null. NaN gives null.
    """
    text = strip_unicode(c)
    value = F.when(text.rlike(_NUMBER_TEXT), text).try_cast(to)
    if isinstance(to, DoubleType):
        value = nan_to_null(value)
    return value


def parse_timestamp(c: Column | str) -> Column:
    """Text exactly ``yyyy-MM-dd HH:mm:ss`` as a zone-less timestamp, else null."""
    c = _col(c)

    def part(start: int, length: int) -> Column:
        return F.substring(c, start, length).cast("int")

    return F.when(
        c.rlike(_DATETIME_TEXT),
        F.try_make_timestamp_ntz(part(1, 4), part(6, 2), part(9, 2), part(12, 2), part(15, 2), part(18, 2)),
    )


def parse_event_date(c: Column | str) -> Column:
    """Text exactly ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss`` naming a real day, as a date.

    Other layouts (``dd/MM/yyyy``), impossible days (``2023-02-31``), junk and
    empty text give null; the row itself is kept by the caller.
    """
    c = _col(c)
    return (
        F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))
        .when(c.rlike(_DATETIME_TEXT), F.to_date(parse_timestamp(c)))
    )
