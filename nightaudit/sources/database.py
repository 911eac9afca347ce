"""Read and write SQL database tables over JDBC."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import closing, contextmanager, suppress
from dataclasses import dataclass, field
from uuid import uuid4

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from nightaudit.session import is_local

URL_SETTING = "spark.nightaudit.database.url"
BATCH_ROWS = 5_000
_IN_PROCESS_URL = "jdbc:derby:memory:nightaudit;create=true"


@dataclass(frozen=True)
class Database:
    """A JDBC database reachable from the executors. ``properties`` holds connection settings such as the user name."""

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_session(cls, spark: SparkSession) -> Database:
        """The database named by ``spark.nightaudit.database.url``.

        A local session may leave it unset and gets the Derby engine that ships with Spark, in its own process.
        """
        url = spark.conf.get(URL_SETTING, None)
        if not url and not is_local(spark):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        return cls(spark, url or _IN_PROCESS_URL)

    @classmethod
    @contextmanager
    def for_trial(cls, spark: SparkSession) -> Iterator[Database]:
        """Like ``from_session``, but the embedded fallback is a new, empty database that is dropped on exit."""
        database = cls.from_session(spark)
        if database.url != _IN_PROCESS_URL:
            yield database
            return
        url = f"jdbc:derby:memory:trial{uuid4().hex}"
        try:
            yield cls(spark, f"{url};create=true")
        finally:
            # Derby reports a successful drop as an error.
            with suppress(Py4JJavaError):
                cls(spark, f"{url};drop=true")._connect()

    def create_schema(self, name: str) -> None:
        """Create the schema if it does not exist, comparing names case-insensitively."""
        with closing(self._connect()) as connection:
            with closing(connection.getMetaData().getSchemas()) as schemas:
                while schemas.next():
                    if schemas.getString(1).lower() == name.lower():
                        return
            with closing(connection.createStatement()) as statement:
                statement.executeUpdate(f"CREATE SCHEMA {name}")

    def replace(self, table: str, df: DataFrame, max_attempts: int = 3) -> int:
        """Truncate the table, insert the rows in batches and return the row count.

        Creates the table, and the schema of a qualified name like ``silver.hotels``, if they do not exist.

        Each task is one transaction. A task that commits just before its executor is lost is retried and inserts
        duplicates, so the row count is verified afterwards and the load is retried on a mismatch.
        """
        if "." in table:
            self.create_schema(table.split(".")[-2])
        expected_count = df.count()
        writer = (
            df.write.format("jdbc")
            .mode("overwrite")
            .options(**self.properties, url=self.url, dbtable=table)
        )
        writer = writer.options(
            truncate=True, batchsize=BATCH_ROWS, numPartitions=self.connections
        )
        for _ in range(max_attempts):
            writer.save()
            if (
                self.query(f"SELECT COUNT(*) AS stored FROM {table}").first()[0]
                == expected_count
            ):
                return expected_count
        raise RuntimeError(
            f"{table} does not hold the expected {expected_count} rows after {max_attempts} loads"
        )

    def query(self, sql: str, split_on: str | None = None) -> DataFrame:
        """Return a query's result. Set ``split_on`` to a numeric or date partition column to read in parallel."""
        reader = self._reader(sql)
        if split_on:
            bounds_sql = f'SELECT MIN("{split_on}") AS lowest, MAX("{split_on}") AS highest FROM ({sql}) bounded'
            lower, upper = self._reader(bounds_sql).load().first()
            if lower is not None:
                reader = reader.options(
                    partitionColumn=split_on,
                    lowerBound=lower,
                    upperBound=upper,
                    numPartitions=self.connections,
                )
        return reader.load()

    def _connect(self) -> JavaObject:
        jvm = self.spark._jvm
        if "driver" in self.properties:
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                self.properties["driver"]
            )
        jdbc_properties = jvm.java.util.Properties()
        jdbc_properties.putAll(dict(self.properties))
        return jvm.java.sql.DriverManager.getConnection(self.url, jdbc_properties)

    def _reader(self, sql: str) -> DataFrameReader:
        reader = self.spark.read.format("jdbc").options(**self.properties)
        return reader.options(
            url=self.url, dbtable=f"({sql}) queried", fetchsize=BATCH_ROWS
        )
