"""Table targets: replace a table's content with a frame, then read it back.

A target is either a folder of Parquet tables (one sub-folder per table) or a
JDBC database. Replacing drops and recreates the table, so its schema follows
the frame; writing five rows and then three leaves three.
"""

from __future__ import annotations

from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from commodex import schemas
from commodex.sinks.snapshots import SnapshotTable, whole_table


class TableTarget:
    """Where published tables live."""

    def replace(self, df: DataFrame, table: str) -> None:
        raise NotImplementedError

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class ParquetTarget(TableTarget):
    """Tables as versioned Parquet folders under ``root``.

    A replace writes a new version beside the old one, and readers turn to it once it is
    complete: a build or a write that fails leaves the old rows readable.
    """

    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def replace(self, df: DataFrame, table: str) -> None:
        versions = SnapshotTable(self.path(table), df.schema)
        versions.commit(df, (versions.latest_version(df.sparkSession) or 0) + 1, buckets=whole_table(df.sparkSession))

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """The newest complete version; raises when the table was never written."""
        (bucket, version), = SnapshotTable(self.path(table), StructType()).current_buckets(spark)
        return spark.read.parquet(f"{self.path(table)}/data/v{version:012d}/bucket={bucket}")


@dataclass(frozen=True)
class JdbcTarget(TableTarget):
    """Tables in a JDBC database.

    A replace fills a new table beside the old one, in parallel from the partitions, and then
    swaps their names in one transaction. A build or write that fails leaves the old rows; the
    next replace takes the unfinished table's place.
    """

    url: str
    properties: dict = field(default_factory=dict)
    batchsize: int = 10_000

    def replace(self, df: DataFrame, table: str) -> None:
        new, old = f"{table}_new", f"{table}_old"
        df.write.mode("overwrite").option("batchsize", self.batchsize).jdbc(self.url, new, properties=dict(self.properties))
        rename = "RENAME TABLE {} TO {}" if self.url.startswith("jdbc:derby:") else "ALTER TABLE {} RENAME TO {}"
        with self._transaction(df.sparkSession) as connection:
            tables = self._tables(connection)
            swap = [rename.format(new, table)]
            if table.lower() in tables:
                swap = [rename.format(table, old), *swap, f"DROP TABLE {old}"]
            for command in swap:
                statement = connection.createStatement()
                statement.execute(command)
                statement.close()

    @contextmanager
    def _transaction(self, spark: SparkSession):
        """A connection whose changes take effect together, or not at all."""
        jvm, properties = spark._jvm, spark._jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, str(value))
        if driver := self.properties.get("driver"):
            loader = jvm.java.lang.Thread.currentThread().getContextClassLoader()
            connection = loader.loadClass(driver).newInstance().connect(self.url, properties)
        else:
            connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()

    @staticmethod
    def _tables(connection) -> set[str]:
        """Lower-case names of the tables in the connection's schema."""
        found, rows = set(), connection.getMetaData().getTables(connection.getCatalog(), connection.getSchema(), "%", None)
        while rows.next():
            found.add(rows.getString("TABLE_NAME").lower())
        return found

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        return spark.read.option("pushDownPredicate", "false").jdbc(self.url, table, properties=dict(self.properties))


# Schemas of the published tables, used to type a table read back from a
# target that does not keep types exactly (CSV, some JDBC databases).
PUBLISHED_SCHEMAS = {
    "yf_rate": schemas.PRICE_TABLE,
    "bi_rate": schemas.POLICY_RATE_TABLE,
    "inflasi_rate": schemas.INFLATION_TABLE,
}


def typed(df: DataFrame, schema) -> DataFrame:
    """Cast the columns of ``df`` to ``schema`` by name, in schema order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_replace_sink(df: DataFrame, table: str, target: TableTarget) -> DataFrame:
    """Drop, recreate and fill ``table`` from ``df``; returns the table read back."""
    target.replace(df, table)
    back = target.read(df.sparkSession, table)
    schema = PUBLISHED_SCHEMAS.get(table)
    return typed(back, schema) if schema is not None and set(back.columns) == set(schema.names) else back
