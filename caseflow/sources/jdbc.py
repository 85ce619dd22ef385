"""Serving tables in a SQL database, through Spark's JDBC data source.

Reads are split into parallel range queries on the date column. A range
replacement loads the new rows into a staging table with Spark's parallel
JDBC writer, then deletes the old range and copies the staged rows in one
database transaction on a driver-side connection, so a failure at any
point leaves the serving table as it was. Credentials travel as connection
properties, never inside the URL or the SQL text.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Names in SQL text are put between these, by the database that the URL names.
QUOTES = {"mysql": "`", "mariadb": "`"}


@dataclass(frozen=True)
class Database:
    """Where the serving tables are. Table names may be qualified, as in ``schema.table``."""

    url: str
    #: Connection properties such as ``user``, ``password`` and ``driver``.
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    regional_table: str = "regional_based"
    country_table: str = "country_based"

    def validate(self) -> None:
        """Refuse settings that cannot work, before anything is read or written."""
        if not self.url.startswith("jdbc:") or not self.url.split(":", 2)[2:]:
            raise ValueError("the database URL must look like jdbc:<database>:...")
        if "password=" in self.url.lower() or not self.properties.get("user"):
            raise ValueError("the database user and password belong in the connection properties")
        for table in (self.regional_table, self.country_table):
            if not table or not all(table.split(".")):
                raise ValueError(f"{table!r} is not a table name")

    def quoted(self, name: str) -> str:
        """A column or table name for SQL text; each part of a qualified name is quoted by itself."""
        quote = QUOTES.get(self.url.split(":")[1], '"')
        return ".".join(quote + part.replace(quote, quote * 2) + quote for part in name.split("."))

    def replacement(self, table: str, staging: str, columns: list[str], column: str = "updated") -> tuple[str, str]:
        """The statements of the transaction: delete from a date on, then take the staged rows."""
        names = ", ".join(self.quoted(c) for c in columns)
        return (
            f"DELETE FROM {self.quoted(table)} WHERE {self.quoted(column)} >= ?",
            f"INSERT INTO {self.quoted(table)} ({names}) SELECT {names} FROM {self.quoted(staging)}",
        )


def scan_jdbc(
    spark: SparkSession, database: Database, table: str, bounds: tuple[dt.date, dt.date] | None = None, partitions: int = 8, column: str = "updated"
) -> DataFrame:
    """Read a serving table; with ``bounds``, its rows of those dates, as ``partitions`` parallel queries."""
    reader = spark.read.format("jdbc").options(**database.properties).option("url", database.url).option("dbtable", database.quoted(table))
    if bounds is None:
        return reader.load()
    ranges = {"partitionColumn": column, "lowerBound": bounds[0].isoformat(), "upperBound": bounds[1].isoformat(), "numPartitions": partitions}
    return reader.options(**ranges).load().where(F.col(column).between(*bounds))


def write_jdbc(df: DataFrame, database: Database, table: str, batch_size: int = 10_000, partitions: int = 8) -> None:
    """Append rows to a table with ``partitions`` parallel batched writers; a missing table is created."""
    writer = df.write.format("jdbc").mode("append").options(**database.properties).option("url", database.url)
    writer.options(dbtable=database.quoted(table), batchsize=batch_size, numPartitions=partitions).save()


def _connection(spark: SparkSession, database: Database):
    """A connection of the driver's own, opened through the JVM (so not with Spark Connect)."""
    jvm = spark.sparkContext._jvm
    properties = jvm.java.util.Properties()
    for key, value in database.properties.items():
        if key == "driver":
            jvm.java.lang.Class.forName(value)
        else:
            properties.setProperty(key, value)
    return jvm.java.sql.DriverManager.getConnection(database.url, properties)


def replace_jdbc_since(df: DataFrame, database: Database, table: str, start: dt.date, column: str = "updated") -> None:
    """Replace every row with ``column >= start`` by the rows of ``df`` in one transaction.

    The connection is opened first, so that a database out of reach gets no staging
    table, and the staging table goes whatever happens after.
    """
    spark = df.sparkSession
    staging = f"{table}_staging_{uuid.uuid4().hex[:12]}"
    delete, insert = database.replacement(table, staging, df.columns, column)
    connection = _connection(spark, database)
    try:
        try:
            write_jdbc(df, database, staging)
            connection.setAutoCommit(False)
            try:
                statement = connection.prepareStatement(delete)
                statement.setDate(1, spark.sparkContext._jvm.java.sql.Date.valueOf(start.isoformat()))
                statement.executeUpdate()
                connection.createStatement().executeUpdate(insert)
                connection.commit()
            except BaseException:
                connection.rollback()
                raise
        finally:
            connection.setAutoCommit(True)
            connection.createStatement().executeUpdate(f"DROP TABLE IF EXISTS {database.quoted(staging)}")
    finally:
        connection.close()
