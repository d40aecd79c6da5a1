"""Scalar ``Column`` helpers used by the warehouse jobs.

All helpers build native Spark expressions, so they stay inside whole-stage
code generation; none evaluates Python per row.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text of a defect document label: "<prefix><number><separator><day-first time>".
DOCUMENT_LABEL_PREFIX = "Работа с браком "
DOCUMENT_LABEL_SEPARATOR = " от "
# Day-first, 24-hour layout of document times in labels.
DAY_FIRST_PATTERN = "dd.MM.yyyy HH:mm:ss"
# Branch state labels: active (no close date) and closed.
BRANCH_ACTIVE = "Действующий"
BRANCH_CLOSED = "Закрытый"
# Lower-case GUID text, 8-4-4-4-12 hex digits.
GUID_PATTERN = "^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """A wall-clock timestamp literal (``timestamp_ntz``), independent of the session zone.

    Accepts a ``datetime`` or ``'yyyy-MM-dd HH:mm:ss'`` text. The literal is
    constant-folded, so comparisons with it reach the Parquet scan as
    pushed filters.
    """
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(str(value)).cast(T.TimestampNTZType())


def local_now(zone: str = "Europe/Moscow") -> dt.datetime:
    """Current wall-clock time in ``zone``, resolved once on the Spark driver.

    Jobs call this once per run and pass the value around as ``as_of`` so
    that every row and every action of the run sees the same clock.
    """
    return dt.datetime.now(ZoneInfo(zone)).replace(tzinfo=None, microsecond=0)


def format_day_first(ts) -> Column:
    """``dd.MM.yyyy HH:mm:ss`` text of a timestamp; fractions are dropped, null stays null."""
    return F.date_format(_col(ts), DAY_FIRST_PATTERN)


def document_label(number, ts, prefix: str = DOCUMENT_LABEL_PREFIX) -> Column:
    """Human-readable document label; a null part contributes nothing, so the label is never null."""
    return F.concat_ws("", F.lit(prefix), _col(number), F.lit(DOCUMENT_LABEL_SEPARATOR), format_day_first(ts))


def days_since(ts, as_of) -> Column:
    """Whole calendar days from the date of ``ts`` to the date of ``as_of``; may be negative."""
    as_of_col = as_of if isinstance(as_of, Column) else ntz_literal(as_of)
    return F.datediff(F.to_date(as_of_col), F.to_date(_col(ts)))


def status_age(sog_ts, op_ts, intake_ts, as_of) -> Column:
    """Age of the last status: from the sog document, else the op document, else intake.

    This is a priority order, not the newest of the three dates.
    """
    return days_since(F.coalesce(_col(sog_ts), _col(op_ts), _col(intake_ts)), as_of)


def first_serial_lower(op_serial, sog_serial) -> Column:
    """The op document's serial, else the sog document's, lower-cased (spaces kept)."""
    return F.lower(F.coalesce(_col(op_serial), _col(sog_serial)))


def date_from_int_key(key) -> Column:
    """Date written by the first eight decimal digits (``yyyyMMdd``) of an integer key.

    Further digits are ignored; null stays null. A key whose first eight
    digits are not a valid date fails the job instead of becoming null.
    """
    k = _col(key)
    text = F.substring(k.cast("string"), 1, 8)
    parsed = F.to_date(text, "yyyyMMdd")
    bad = F.raise_error(F.concat(F.lit("invalid date key: "), k.cast("string")))
    return F.when(k.isNull(), F.lit(None).cast("date")).when(parsed.isNull(), bad.cast("date")).otherwise(parsed)


def open_closed_flag(close_key) -> Column:
    """Active when there is no close key, closed otherwise (future close dates included)."""
    return F.when(_col(close_key).isNull(), F.lit(BRANCH_ACTIVE)).otherwise(F.lit(BRANCH_CLOSED))


_STRAIGHT = ("^([0-9a-f]{8})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{4})([0-9a-f]{12})$", "$1-$2-$3-$4-$5")
# Mixed-endian layout: the first three groups (4, 2 and 2 bytes) are byte-reversed.
_MIXED = (
    "^(..)(..)(..)(..)(..)(..)(..)(..)([0-9a-f]{4})([0-9a-f]{12})$",
    "$4$3$2$1-$6$5-$8$7-$9-$10",
)


def guid_from_binary(b, layout: str = "mixed") -> Column:
    """Lower-case GUID text of a 16-byte binary id.

    ``layout`` is ``"straight"`` (bytes in order) or ``"mixed"`` (bytes 0-3,
    4-5 and 6-7 each reversed, 8-15 in order). Null or non-16-byte input
    gives null.
    """
    pattern, repl = {"straight": _STRAIGHT, "mixed": _MIXED}[layout]
    c = _col(b)
    text = F.regexp_replace(F.lower(F.hex(c)), pattern, repl)
    return F.when(F.octet_length(c) == 16, text)


def key_to_string(key) -> Column:
    """A GUID key as lower-case text; text input is kept as is and null stays null."""
    c = _col(key)
    return c.cast("string")


def is_guid_text(c) -> Column:
    """True when the value is lower-case 8-4-4-4-12 hex text."""
    return _col(c).rlike(GUID_PATTERN)


def md5_guid(text) -> Column:
    """MD5 of the UTF-8 bytes of ``text`` as lower-case GUID text."""
    return F.regexp_replace(F.md5(_col(text)), _STRAIGHT[0], _STRAIGHT[1])
