"""Column expressions shared by the jobs. All are built-in Spark expressions,
so they stay inside whole-stage code generation."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text forms of a membership flag, after trimming and lower-casing.
MEMBER_TRUE = ("true", "yes", "1")
MEMBER_FALSE = ("false", "no", "0", "")

# Format of times written as text into the warehouse targets.


def member_flag(col: str | Column = "is_member") -> Column:
    """Raw membership text as a boolean: true, false, or null when unreadable."""
    norm = F.lower(F.trim(F.col(col) if isinstance(col, str) else col))
    return (F.when(norm.isin(*MEMBER_TRUE), F.lit(True))
            .when(norm.isin(*MEMBER_FALSE), F.lit(False)))


def segment_predicate(include_all: bool = True, members: bool = False,
                      fruit: bool = False) -> Column:
    """The filter behind every purchase segment.

    ``include_all`` keeps every line. Otherwise each enabled test must hold:
    ``members`` keeps lines whose flag reads as true, ``fruit`` keeps lines whose
    item type is exactly ``fruit``. With no test enabled every line is kept.
    Membership is parsed from text first, so that ``"False"`` is not truthy.
    """
    if include_all:
        return F.lit(True)
    tests = []
    if members:
        tests.append(F.coalesce(member_flag("is_member"), F.lit(False)))
    if fruit:
        tests.append(F.coalesce(F.col("item_type") == F.lit("fruit"), F.lit(False)))
    pred = F.lit(True)
    for test in tests:
        pred = pred & test
    return pred


def phone_normal_form(col: str | Column) -> Column:
    """Digits only, with a leading international 234 written as a local 0."""
    digits = F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"[^0-9]", "")
    return F.regexp_replace(digits, r"^234", "0")


def time_text(col: str | Column) -> Column:
    """A timestamp without zone as 'yyyy-MM-dd HH:mm:ss' text; null stays null.

    Cut from the value's own text, so no session time zone can shift it.
    """
    return F.substring((F.col(col) if isinstance(col, str) else col).cast("string"), 1, 19)


def whole_seconds(col: str | Column) -> Column:
    """A timestamp without zone cut to the second, in any session time zone."""
    return time_text(col).cast("timestamp_ntz")


def date_text(col: str | Column) -> Column:
    return (F.col(col) if isinstance(col, str) else col).cast("date").cast("string")


def to_time(col: str | Column, pattern: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Text to a timestamp without zone; text that doesn't fit fails the job."""
    return F.to_timestamp_ntz(F.col(col) if isinstance(col, str) else col, F.lit(pattern))


def ts_literal(value: datetime) -> Column:
    """A timestamp without zone as a plan literal, so filters on it reach the scan.

    It goes through text, so neither the Python process's nor the session's
    time zone can shift it.
    """
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def between_inclusive(col: str | Column, start: datetime, end: datetime,
                      closed: str = "both") -> Column:
    """``start <= col <= end``; null times are out.

    ``closed="left"`` gives ``start <= col < end``, so windows that chain end
    to start never hold the same row twice.
    """
    c = F.col(col) if isinstance(col, str) else col
    upper = (c <= ts_literal(end)) if closed == "both" else (c < ts_literal(end))
    if closed not in ("both", "left"):
        raise ValueError("closed must be 'both' or 'left'")
    return (c >= ts_literal(start)) & upper


def to_number(col: str | Column, dtype: str = "decimal(18,2)", strict: bool = False) -> Column:
    """Text to a number. Unreadable text gives null, or fails the job when
    ``strict`` (a plain cast under ANSI mode)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast(dtype) if strict else c.try_cast(dtype)
