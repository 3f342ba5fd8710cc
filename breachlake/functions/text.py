"""Column expressions for the text rules the incident load follows.

All of them are built from Spark's own functions so they stay inside whole-stage
code generation; none needs Python at run time.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space is U+0009 to U+000D and U+0020; Java's ``\s`` is exactly that set.
# ``\z`` is the very end; ``$`` would also match before a final line separator.
_WHOLE_NUMBER = r"^\s*([+-]?[0-9]+)\s*\z"
_BLANK = r"^\s*\z"
_PADDED = r"^\s|\s\z"

# Logins and passwords typed at a prompt lose U+0000 to U+0020 at both ends.
_OUTER_CONTROL = "".join(map(chr, range(0x21)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_whole_number(c: Column | str, data_type: str) -> Column:
    """Parse text as an optionally signed whole decimal number.

    Outer white space is removed first. Anything else ('NA', empty, '1,000',
    '12.7', '1e6', a value out of range for ``data_type``) and NULL give NULL.
    """
    digits = F.regexp_extract(_col(c), _WHOLE_NUMBER, 1)
    return F.when(digits != "", digits.try_cast(data_type))


def parse_year(c: Column | str = "year") -> Column:
    return parse_whole_number(c, "int")


def parse_user_count(c: Column | str = "number_of_users_affected") -> Column:
    return parse_whole_number(c, "bigint")


def is_blank(c: Column | str) -> Column:
    """True for the empty string or white space only; NULL for NULL."""
    return _col(c).rlike(_BLANK)


def is_padded(c: Column | str) -> Column:
    """True when a non-blank value starts or ends with white space."""
    return ~is_blank(c) & _col(c).rlike(_PADDED)


def is_unparsed(c: Column | str, data_type: str) -> Column:
    """True when a non-NULL text is neither 'NA' nor blank and still fails to parse."""
    col = _col(c)
    return (
        col.isNotNull()
        & (col != "NA")
        & ~is_blank(col)
        & parse_whole_number(col, data_type).isNull()
    )


def strip_outer_control(c: Column | str) -> Column:
    """Remove characters U+0000 to U+0020 from both ends, as a login prompt does."""
    return F.btrim(_col(c), F.lit(_OUTER_CONTROL))


def is_known(c: Column | str) -> Column:
    """A categorical value is known when it is neither NULL nor exactly 'NA'."""
    col = _col(c)
    return col.isNotNull() & (col != "NA")


def hour_start_utc(ts: Column | str) -> Column:
    """Truncate a timestamp to its hour in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def day_utc(ts: Column | str) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))
