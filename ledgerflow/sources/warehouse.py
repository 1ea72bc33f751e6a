"""A warehouse kept as Parquet folders: targets, the bookkeeping table and the run log.

A load writes to several tables: its target, the run log, the report and the
windows it covered. Each of its writes goes to a new folder, and one empty file
under ``commits`` makes all of them visible at once. Readers list that folder
first, so rows of a load that stopped halfway are never seen, and the load can
simply be run again. A load with a name is committed once only.

Targets are partitioned by department. The bookkeeping table is small; each
change is written as a new version folder and the highest version is current,
so a reader never sees a half-written table and a failed run leaves the
previous version in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime
from urllib.parse import quote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.functions.columns import ts_literal
from ledgerflow.operators.bookkeeping import RECORDS_SCHEMA, empty_records
from ledgerflow.sources.files import list_dirs, list_names, touch
from ledgerflow.sources.statistics import highest_id

RUN_LOG_SCHEMA = "script_name string, as_of timestamp_ntz, rows_loaded bigint"
REPORT_SCHEMA = "script_name string, as_of timestamp_ntz, column_name string, rows_loaded bigint, non_null bigint"
WINDOWS_SCHEMA = "script_name string, window_start timestamp_ntz, window_end timestamp_ntz"


class Commit:
    """Rows for several tables that become visible together."""

    def __init__(self, wh: Warehouse):
        self.wh = wh
        # The leading letter keeps Spark from reading the folder's name as a number.
        self.id = "c" + uuid.uuid4().hex

    def append(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = (),
               rows_per_file: int | None = None, **metrics) -> dict:
        """Write ``rows``; return their count (``rows``) and any further
        aggregates given as keyword Columns, all computed during the write."""
        seen = Observation(f"append_{name}")
        observed = rows.observe(seen, F.count(F.lit(1)).alias("rows"),
                                *[c.alias(k) for k, c in metrics.items()])
        writer = observed.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        if rows_per_file:
            writer = writer.option("maxRecordsPerFile", rows_per_file)
        writer.parquet(f"{self.wh.path(name)}/commit={self.id}")
        return dict(seen.get)

    def note(self, name: str, rows: DataFrame) -> None:
        """Append a few rows about the load, in one file."""
        self.append(name, rows.coalesce(1))

    def log_run(self, job: str, as_of: datetime, rows_loaded: int) -> None:
        entry = self.wh.spark.range(1).select(
            F.lit(job).alias("script_name"), ts_literal(as_of).alias("as_of"),
            F.lit(rows_loaded).cast("bigint").alias("rows_loaded"))
        self.note("run_log", entry)


class Warehouse:
    """Targets and job state under one root folder (local path or any Hadoop URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # Commits -------------------------------------------------------------

    @contextmanager
    def commit(self, run: str | None = None) -> Iterator[Commit]:
        """What is appended inside the ``with`` block becomes visible at its end,
        or not at all if the block fails. ``run`` names the load, see ``run_commit``."""
        change = Commit(self)
        yield change
        touch(self.spark, f"{self.path('commits')}/{change.id}~{quote(run or change.id, safe='')}")

    def _commits(self) -> dict[str, str]:
        """Run name -> its commit. Of two that raced under one name, one counts."""
        found: dict[str, str] = {}
        for name in sorted(list_names(self.spark, self.path("commits"))):
            commit, _, run = name.partition("~")
            if run:
                found.setdefault(run, commit)
        return found

    def run_commit(self, run: str) -> str | None:
        """The commit of the load named ``run``, if it is complete."""
        return self._commits().get(quote(run, safe=""))

    def _committed(self, name: str, only: str | None = None) -> list[str]:
        """Folders of table ``name`` that readers may see (or those of one commit)."""
        wanted = {only} if only else set(self._commits().values())
        folders = sorted(list_dirs(self.spark, self.path(name)))
        return [f"{self.path(name)}/{folder}" for folder in folders if folder.removeprefix("commit=") in wanted]

    def read(self, name: str, schema: StructType | str, commit: str | None = None) -> DataFrame:
        """The committed rows of a table; empty when it has none."""
        paths = self._committed(name, commit)
        empty = self.spark.createDataFrame([], schema)
        if not paths:
            return empty
        rows = self.spark.read.schema(schema).option("basePath", self.path(name)).parquet(*paths)
        return rows.select(*empty.columns)

    # Targets -------------------------------------------------------------

    def has(self, name: str) -> bool:
        """Has anything been committed to this target yet?"""
        return bool(self._committed(name))

    def read_target(self, name: str, schema: StructType) -> DataFrame:
        """The target's rows in ``schema`` order; empty when never written.

        Read with the declared schema, so a partition label that looks like a
        number (``007``) stays text instead of being inferred as one.
        """
        return self.read(name, schema)

    def highest_id(self, name: str) -> int:
        """The target's highest id, 0 when it holds none; no column is read for it."""
        return highest_id(self.spark, self._committed(name))

    def append(self, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ("department",),
               rows_per_file: int | None = None) -> int:
        """Append ``rows`` and return how many were written, counted during the
        write itself (no second pass over the rows)."""
        return int(self.append_observed(name, rows, partition_by, rows_per_file)["rows"])

    def append_observed(self, name: str, rows: DataFrame,
                        partition_by: tuple[str, ...] = ("department",),
                        rows_per_file: int | None = None, **metrics) -> dict:
        """Append ``rows`` to one table; see ``Commit.append``."""
        with self.commit() as change:
            return change.append(name, rows, partition_by, rows_per_file, **metrics)

    # Bookkeeping ---------------------------------------------------------

    def _versions(self) -> list[int]:
        names = list_dirs(self.spark, self.path("records"))
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("version="))

    def records(self) -> DataFrame:
        """The current bookkeeping table (rec_id, script_name, record)."""
        versions = self._versions()
        if not versions:
            return empty_records(self.spark)
        return self.spark.read.schema(RECORDS_SCHEMA).parquet(
            f"{self.path('records')}/version={versions[-1]}")

    def save_records(self, table: DataFrame) -> None:
        """Write ``table`` as the next version; the current one is never overwritten."""
        versions = self._versions()
        nxt = (versions[-1] + 1) if versions else 1
        table.coalesce(1).write.mode("errorifexists").parquet(f"{self.path('records')}/version={nxt}")

    def seed_records(self, table: DataFrame) -> None:
        """Start the bookkeeping table from existing rows (for example an older system's)."""
        self.save_records(table.select("rec_id", "script_name", "record"))

    # Run log -------------------------------------------------------------

    def run_log(self, commit: str | None = None) -> DataFrame:
        return self.read("run_log", RUN_LOG_SCHEMA, commit)

    def reports(self, commit: str | None = None) -> DataFrame:
        """Completeness reports of the loads."""
        return self.read("load_reports", REPORT_SCHEMA, commit)

    def windows(self) -> DataFrame:
        """The time windows that loads have covered."""
        return self.read("load_windows", WINDOWS_SCHEMA)
