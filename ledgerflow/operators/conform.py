"""Reshape a source table to a declared warehouse schema in one projection.

A load is described by a ``LoadSpec``: which source column feeds which target
column, which times become text, which constants label the rows, and the
target ``StructType``. ``conform`` turns that into a single ``select``:
target columns the source lacks become typed nulls, so the padding is derived
from the target schema instead of being listed by hand.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.columns import date_text, time_text, whole_seconds


@dataclass(frozen=True)
class LoadSpec:
    """How one source table maps to one warehouse target.

    mapping:     source column -> target column (renames and pass-through)
    copies:      target column -> source column it repeats
    time_text:   source columns written as 'yyyy-MM-dd HH:mm:ss' text
    date_text:   source columns written as 'yyyy-MM-dd' text
    time_floor:  source columns cut to whole seconds but kept as timestamps
    constants:   target column -> literal value (labels such as department)
    target:      the target schema; its order is the output order
    key:         the source key column
    time_column: the source column a windowed load filters on
    """

    name: str
    mapping: dict[str, str]
    target: StructType
    key: str = "id"
    time_column: str | None = None
    copies: dict[str, str] = field(default_factory=dict)
    time_text: tuple[str, ...] = ()
    date_text: tuple[str, ...] = ()
    time_floor: tuple[str, ...] = ()
    constants: dict[str, object] = field(default_factory=dict)

    @property
    def source_columns(self) -> list[str]:
        cols = list(self.mapping) + [c for c in self.copies.values() if c not in self.mapping]
        return list(dict.fromkeys(cols))


def _source_value(spec: LoadSpec, column: str) -> Column:
    c = F.col(column)
    if column in spec.time_text:
        return time_text(c)
    if column in spec.date_text:
        return date_text(c)
    if column in spec.time_floor:
        return whole_seconds(c)
    return c


def conform(df: DataFrame, spec: LoadSpec, extra: dict[str, Column] | None = None) -> DataFrame:
    """One projection from the source to ``spec.target``.

    ``extra`` supplies computed target columns (for example generated ids).
    Every output column is cast to its declared type.
    """
    extra = extra or {}
    feeds = {target: source for source, target in spec.mapping.items()}
    cols = []
    for fld in spec.target.fields:
        name, dtype = fld.name, fld.dataType
        if name in extra:
            value = extra[name]
        elif name in spec.constants:
            value = F.lit(spec.constants[name])
        elif name in spec.copies:
            value = _source_value(spec, spec.copies[name])
        elif name in feeds:
            value = _source_value(spec, feeds[name])
        else:
            value = F.lit(None)
        cols.append(value.cast(dtype).alias(name))
    return df.select(*cols)


def rename_by_map(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename by name in one projection; absent keys are ignored and other
    columns kept. Unlike chained renames, ``{a: b, b: c}`` swaps cleanly."""
    return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename every column by position; the number of names must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names for {len(df.columns)} columns")
    return df.toDF(*names)


def pad_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select ``schema``'s columns in order, adding missing ones as typed nulls."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f.name) if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])
