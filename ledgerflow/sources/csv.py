"""Header CSV files: reading as text or typed, exports that read back unchanged,
and imports that set aside lines that do not parse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerflow.session import new_run_dir
from ledgerflow.sources.csv_records import csv_records
from ledgerflow.sources.files import hadoop_fs, path_exists

CORRUPT = "_corrupt_record"

# Options that make a CSV round trip exact: blanks are kept, quotes are
# doubled, and times keep their microseconds.
ROUND_TRIP = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "quote": '"',
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "encoding": "UTF-8",
    # Quoted text may hold line breaks.
    "multiLine": "true",
}


def read_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Every cell as text, blanks kept, in the header's column names."""
    # Only the header is read for the names.
    names = spark.read.options(**ROUND_TRIP).csv(path).columns
    return read_csv_typed(spark, path, StructType([StructField(name, StringType()) for name in names]))


def read_csv_typed(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Typed columns: from ``schema`` when given, else inferred.

    With a schema, a large file is read by many tasks even where its text
    holds line breaks (see ``sources.csv_records``). Inference reads each file
    in one task; use it for small files only.
    """
    if schema is None:
        return spark.read.options(**ROUND_TRIP).option("inferSchema", "true").csv(path)
    cells = F.from_csv("record", ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema), ROUND_TRIP)
    return csv_records(spark, path).select(cells.alias("cells")).select("cells.*")


def export_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> str:
    """Write header CSV files in the given column order as the export at ``path``.

    The files are written beside ``path`` first, so that readers of ``path``
    see a whole export at any time. An earlier export isn't deleted: it is
    moved aside to ``<path>.replaced-<id>`` when the new one takes its place.
    Each task writes its own file. Returns ``path``.
    """
    spark, path, run = df.sparkSession, path.rstrip("/"), uuid.uuid4().hex
    df.select(*(columns or df.columns)).write.mode("errorifexists").options(**ROUND_TRIP).csv(f"{path}.new-{run}")
    if path_exists(spark, path):
        _move(spark, path, f"{path}.replaced-{run}")
    _move(spark, f"{path}.new-{run}", path)
    return path


def _move(spark: SparkSession, source: str, target: str) -> None:
    fs, where = hadoop_fs(spark, source)
    if not fs.rename(where, hadoop_fs(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_export(spark: SparkSession, path: str, schema: StructType,
                columns: list[str] | None = None) -> DataFrame:
    """Read the export at ``path`` with its schema, in the exported column order."""
    return read_csv_typed(spark, path, StructType([schema[c] for c in columns or schema.fieldNames()]))


def read_with_quarantine(spark: SparkSession, path: str, schema: StructType,
                         quarantine_path: str | None = None,
                         staging_path: str | None = None) -> DataFrame:
    """Read header CSV with a declared schema; lines that do not parse go to
    ``quarantine_path`` (their text in ``line``, beside the fields that did
    parse) and are left out of the result.

    Each line is a row, so an unclosed quote costs no line but its own, and a
    large file is read by many tasks; text with line breaks needs
    ``read_csv_typed``. The header is checked against the schema's names and
    blanks are kept.
    The file is parsed once: every line is written to ``staging_path`` (by
    default a new folder under the work root), split by whether it parsed,
    and the result reads the valid part back. So the parse is not repeated
    per consumer and the result's lineage starts at those files.
    """
    staging_path = staging_path or new_run_dir(spark, "csv_import")
    with_corrupt = StructType(list(schema.fields) + [StructField(CORRUPT, StringType(), True)])
    raw = (spark.read.options(**ROUND_TRIP)
           .option("multiLine", "false")
           .option("mode", "PERMISSIVE")
           .option("enforceSchema", "false")
           .option("columnNameOfCorruptRecord", CORRUPT)
           .schema(with_corrupt).csv(path))
    (raw.withColumn("parsed", F.col(CORRUPT).isNull())
     .write.mode("errorifexists").partitionBy("parsed").parquet(f"{staging_path}/lines"))
    staged = spark.read.schema(StructType(with_corrupt.fields + [StructField("parsed", BooleanType())])) \
        .parquet(f"{staging_path}/lines")
    if quarantine_path is not None:
        (staged.where(~F.col("parsed")).drop("parsed").withColumnRenamed(CORRUPT, "line")
         .write.mode("append").parquet(quarantine_path))
    return staged.where(F.col("parsed")).select(*schema.fieldNames())
