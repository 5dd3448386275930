"""JDBC source and sink for relational databases, such as a dashboard's PostgreSQL backend."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeloom.errors import VerificationError


@dataclass(frozen=True)
class Database:
    """A database that executors access directly, with at most `connections` concurrent connections.

    The JDBC driver jar must be on Spark's classpath. `options` are passed through to Spark's JDBC
    data source; use them to set `user` and `password`.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def _options(self, **overrides: object) -> dict[str, object]:
        return {
            "url": self.url,
            "numPartitions": self.connections,
            **self.options,
            **overrides,
        }

    def _load(self, **overrides: object) -> DataFrame:
        return self.spark.read.load(format="jdbc", **self._options(**overrides))

    def read(self, table: str, split_by: str | None = None) -> DataFrame:
        """Read a table, optionally range-partitioned on the numeric or date column `split_by`."""
        df = self._load(dbtable=table)
        if split_by is None:
            return df
        lower, upper = df.agg(F.min(split_by), F.max(split_by)).first()
        if lower is None:
            return df
        return self._load(
            dbtable=table, partitionColumn=split_by, lowerBound=lower, upperBound=upper
        )

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and return its result."""
        return self._load(query=sql)

    def replace(self, table: str, df: DataFrame) -> int:
        """Drop and rewrite a table, then verify and return its row count."""
        df.write.save(format="jdbc", mode="overwrite", **self._options(dbtable=table))
        expected_rows = df.count()
        actual_rows = self.query(f"SELECT COUNT(*) AS loaded FROM {table}").first()[0]
        if actual_rows != expected_rows:
            raise VerificationError(
                f"{table} holds {actual_rows} rows instead of {expected_rows}"
            )
        return expected_rows

    def append(self, table: str, df: DataFrame) -> int:
        """Append to a table, creating it if needed, and return the number of rows appended."""
        df.write.save(format="jdbc", mode="append", **self._options(dbtable=table))
        return df.count()
