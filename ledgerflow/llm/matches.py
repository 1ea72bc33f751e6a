"""Places where a regular expression matches, with built-in functions only."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

PLACE = "struct<start:int,end:int,value:string,part:string>"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def places(text: Column, pattern: str, group: int = 0) -> Column:
    """An array of every leftmost, non-overlapping match of ``pattern``.

    Each has its ``start`` and ``end`` (characters, end exclusive), its
    ``value`` and, as ``part``, the text of ``group``. Null text has none.
    """
    text = F.coalesce(text, F.lit(""))

    def place_next(done: Column, piece: Column) -> Column:
        start = done["end"] + piece["gap"]
        end = start + F.length(piece["value"])
        place = F.struct(start.alias("start"), end.alias("end"), piece["value"].alias("value"),
                         piece["part"].alias("part"))
        return F.struct(end.alias("end"), F.concat(done["places"], F.array(place)).alias("places"))

    def locate(values: Column) -> Column:
        parts = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else values
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(values))
        pieces = F.zip_with(gaps, F.arrays_zip(values.alias("value"), parts.alias("part")),
                            lambda gap, match: F.struct(F.length(gap).alias("gap"), match["value"].alias("value"),
                                                        match["part"].alias("part")))
        nothing = F.struct(F.lit(0).alias("end"), F.array().cast(f"array<{PLACE}>").alias("places"))
        return F.aggregate(pieces, nothing, place_next, lambda done: done["places"])

    return once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), locate)
