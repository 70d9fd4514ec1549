"""Column builders shared by the jobs.

All of them are native Spark expressions, so they stay inside whole-stage code
generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nullif_empty(c: ColumnOrName) -> Column:
    """``NULLIF(x, '')``: the empty string becomes NULL."""
    c = _col(c)
    return F.when(c != F.lit(""), c)


def like_any(c: ColumnOrName, patterns: Sequence[str]) -> Column:
    """True when the text matches any SQL ``LIKE`` pattern; square brackets are literal."""
    c = _col(c)
    out = None
    for p in patterns:
        term = c.like(p)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def strip_pattern(c: ColumnOrName, pattern: str) -> Column:
    """Delete every match of a regular expression."""
    return F.regexp_replace(_col(c), pattern, "")


def seconds_crossed(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Number of second boundaries crossed from ``start`` to ``end``.

    Both sides are truncated to the second first, so 0.9 s to 1.1 s counts one.
    """
    s = F.date_trunc("second", _col(start))
    e = F.date_trunc("second", _col(end))
    return F.timestamp_diff("SECOND", s, e)


def length_prefixed(*cols: ColumnOrName, null_marker: str = "~") -> Column:
    """Unambiguous text encoding ``len:value|len:value`` of several columns.

    A NULL part is written as the bare ``null_marker`` (it carries no colon, so it
    cannot be confused with a value).
    """
    parts = []
    for c in cols:
        s = _col(c).cast("string")
        parts.append(F.coalesce(F.concat(F.char_length(s).cast("string"), F.lit(":"), s),
                                F.lit(null_marker)))
    return F.concat_ws("|", *parts)


def surrogate_key(*cols: ColumnOrName) -> Column:
    """Deterministic 60-bit id: the first 15 hex digits of SHA-256 of the encoded parts."""
    digest = F.sha2(length_prefixed(*cols), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def row_hash(*cols: ColumnOrName, sep: str = "|") -> Column:
    """Lower-case hex SHA-256 of the separator-joined parts; NULL parts are skipped."""
    return F.sha2(F.concat_ws(sep, *[_col(c).cast("string") for c in cols]), 256)


def row_hash_null_safe(*cols: ColumnOrName) -> Column:
    """SHA-256 of the length-prefixed encoding, so distinct payloads never share input."""
    return F.sha2(length_prefixed(*cols), 256)


def bit_is_set(flags: ColumnOrName, bit: int) -> Column:
    return (_col(flags).bitwiseAND(F.lit(bit)) != 0)


def bit_set(flags: ColumnOrName, bit: int) -> Column:
    return F.coalesce(_col(flags), F.lit(0)).bitwiseOR(F.lit(bit))


def bit_clear(flags: ColumnOrName, bit: int) -> Column:
    return F.coalesce(_col(flags), F.lit(0)).bitwiseAND(F.bitwise_not(F.lit(bit)))


def weighted_checksum(digits: ColumnOrName, weights: Sequence[int], modulus: int = 11) -> Column:
    """``SUM(digit_i * weight_i) % 11 % 10`` over the leading digits of a text.

    The sum is unrolled into one expression per position, so it needs no explode and
    no shuffle. A non-digit character yields NULL.
    """
    d = _col(digits)
    total = None
    for i, w in enumerate(weights, start=1):
        term = F.substring(d, i, 1).try_cast("int") * F.lit(w)
        total = term if total is None else total + term
    return (total % F.lit(modulus)) % F.lit(10)


def year_end(as_of: ColumnOrName) -> Column:
    """31 December of the year of ``as_of``."""
    a = _col(as_of)
    return F.make_date(F.year(a), F.lit(12), F.lit(31))


def timestamp_ntz_text(c: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` into a zone-less timestamp; anything else is NULL.

    The parts are assembled with ``try_make_timestamp_ntz`` so no session time zone
    (and no daylight-saving gap) takes part.
    """
    c = _col(c)
    ok = c.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:[0-5]\d\z")
    # The layout is fixed once the pattern matches, so the parts sit at known offsets.
    parts = [F.substring(c, pos, n).try_cast("int")
             for pos, n in ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2), (18, 2))]
    return F.when(ok, F.try_make_timestamp_ntz(*parts))


def date_text(c: ColumnOrName) -> Column:
    """Parse ``YYYY-MM-DD`` into a date; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(r"^\d{4}-\d{2}-\d{2}\z"), F.try_to_date(c, "yyyy-MM-dd"))
