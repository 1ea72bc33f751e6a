"""Database sources and sinks over JDBC.

Connection settings always come from the caller; nothing here names a host,
user or password.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class Connection:
    url: str
    user: str | None = None
    password: str | None = None
    driver: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def properties(self) -> dict[str, str]:
        props = dict(self.options)
        if self.user is not None:
            props["user"] = self.user
        if self.password is not None:
            props["password"] = self.password
        if self.driver is not None:
            props["driver"] = self.driver
        return props


def range_predicates(bounds: list[tuple[int, int]], column: str = "id") -> list[str]:
    """One WHERE clause per id range, covering every id exactly once.

    ``bounds`` are (lower, upper) pairs in ascending order, as from
    ``operators.sequence.id_ranges``. The first range is open below and the
    last open above, so ids added since the bounds were taken still load;
    null ids get a range of their own.
    """
    uppers = [u for _, u in bounds]
    preds = []
    for i, upper in enumerate(uppers):
        tests = []
        if i > 0:
            tests.append(f"{column} > {uppers[i - 1]}")
        if i < len(uppers) - 1:
            tests.append(f"{column} <= {upper}")
        preds.append(" AND ".join(tests) or f"{column} IS NOT NULL")
    if not preds:
        preds.append(f"{column} IS NOT NULL")
    preds.append(f"{column} IS NULL")
    return preds


def read_table(spark: SparkSession, conn: Connection, table: str,
               bounds: list[tuple[int, int]] | None = None, column: str = "id",
               fetch_size: int = 10_000) -> DataFrame:
    """A whole table, read in parallel: one partition per id range."""
    props = {**conn.properties(), "fetchsize": str(fetch_size), "preferTimestampNTZ": "true"}
    if bounds:
        return spark.read.jdbc(conn.url, table, predicates=range_predicates(bounds, column),
                               properties=props)
    return spark.read.jdbc(conn.url, table, properties=props)


def read_query(spark: SparkSession, conn: Connection, sql: str) -> DataFrame:
    """The result of a query the database runs, as a DataFrame."""
    return (spark.read.format("jdbc").option("url", conn.url).option("query", sql)
            .option("preferTimestampNTZ", "true").options(**conn.properties()).load())


def append_table(df: DataFrame, conn: Connection, table: str, batch_size: int = 1000,
                 max_connections: int | None = None,
                 column_types: str | None = None) -> None:
    """Append by column name in inserts of ``batch_size`` rows; a missing
    table is created. ``max_connections`` bounds the writers the database sees."""
    writer = (df.write.format("jdbc").mode("append").option("url", conn.url)
              .option("dbtable", table).option("batchsize", str(batch_size))
              .options(**conn.properties()))
    if max_connections:
        writer = writer.option("numPartitions", str(max_connections))
    if column_types:
        writer = writer.option("createTableColumnTypes", column_types)
    writer.save()


def high_water_mark_sql(table: str, column: str = "id", group_by: str | None = None) -> str:
    """The statement that asks the database for the highest id (0 when the
    table is empty), per ``group_by`` value when given."""
    if group_by:
        return (f"SELECT {group_by}, MAX({column}) AS last_id, COUNT(DISTINCT {column}) AS rows "
                f"FROM {table} GROUP BY {group_by}")
    return f"SELECT COALESCE(MAX({column}), 0) AS last_id FROM {table}"


def read_high_water_mark(spark: SparkSession, conn: Connection, table: str, column: str = "id",
                         group_by: str | None = None) -> DataFrame:
    """The high-water mark computed by the database itself: only the
    aggregate crosses the connection, never the table's rows."""
    return read_query(spark, conn, high_water_mark_sql(table, column, group_by))
