"""Read and write relational database tables over JDBC."""

import uuid
from bisect import bisect_right
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import accumulate
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NumericType

SETTINGS_PREFIX = "spark.shelfpick.jdbc."
_MAX_WRITE_ATTEMPTS = 3
# String keys are counted by longer prefixes until none exceeds this fraction of a partition.
_PREFIX_LENGTHS = (2, 4, 6, 8, 12, 16, 24, 32)
_MAX_PREFIX_FRACTION = 0.01
_MAX_PREFIXES = 1 << 17


def get_jdbc_setting(spark: SparkSession, name: str) -> str:
    """Return the required setting ``spark.shelfpick.jdbc.<name>``."""
    value = spark.conf.get(SETTINGS_PREFIX + name, None)
    if not value:
        raise ValueError(f"The setting {SETTINGS_PREFIX}{name} is missing")
    return value


@dataclass(frozen=True)
class Database:
    """A JDBC database with a per-job limit on concurrent connections."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: dict[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @staticmethod
    def is_configured(spark: SparkSession) -> bool:
        return bool(spark.conf.get(SETTINGS_PREFIX + "url", None))

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database":
        """Create an instance from the session's ``spark.shelfpick.jdbc.*`` settings."""
        properties = {
            name: value
            for name in ("driver", "user", "password")
            if (value := spark.conf.get(SETTINGS_PREFIX + name, None)) is not None
        }
        connections = int(
            spark.conf.get(SETTINGS_PREFIX + "connections", str(cls.connections))
        )
        return cls(spark, get_jdbc_setting(spark, "url"), properties, connections)

    def read(self, table: str, partition_col: str) -> DataFrame:
        """Read a table in roughly equal partitions, split on a numeric or string column.

        Each row goes to the first partition whose upper bound exceeds its key, or else to the last.
        Every row is therefore read exactly once, regardless of null keys or database collation.
        """
        key_field = {f.name.lower(): f for f in self._open(table).schema}[
            partition_col.lower()
        ]
        column = self._dialect.quoteIdentifier(key_field.name)
        find_bounds = (
            self._steps
            if isinstance(key_field.dataType, NumericType)
            else self._prefixes
        )
        predicates, lower_bound_filters = [], ["1 = 1"]
        for bound in dict.fromkeys(
            find_bounds(table, column) if self.connections > 1 else []
        ):
            predicates.append(
                " AND ".join([*lower_bound_filters, f"{column} < {bound}"])
            )
            lower_bound_filters.append(f"{column} >= {bound}")
        predicates.append(f"{' AND '.join(lower_bound_filters)} OR {column} IS NULL")
        options = {
            "fetchsize": "10000",
            "preferTimestampNTZ": "true",
            **self.properties,
        }
        return self.spark.read.jdbc(
            self.url, table, predicates=predicates, properties=options
        )

    def create(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Create a table from ``df``. ``column_types`` overrides the types of selected columns."""
        self._write(table, df, "errorifexists", column_types)

    def overwrite(
        self, table: str, df: DataFrame, column_types: str | None = None
    ) -> None:
        """Atomically replace a table's rows, creating the table if it does not exist.

        Rows are loaded into a staging table, then copied to the target in one transaction. Each
        write task commits independently, so a task that is retried after committing inserts
        duplicates. The staged row count is therefore validated, and the load retried on a mismatch.
        """
        expected_count = df.count()
        for _ in range(_MAX_WRITE_ATTEMPTS):
            with self._staging_table(df, column_types) as staging:
                self._write(staging, df, "append")
                if self.count(staging) == expected_count:
                    self._write(table, df.limit(0), "ignore", column_types)
                    target_cols, source_cols = (
                        self._columns(t, df) for t in (table, staging)
                    )
                    self._transact(
                        f"DELETE FROM {table}",
                        f"INSERT INTO {table} ({target_cols}) SELECT {source_cols} FROM {staging}",
                    )
                    return
        raise RuntimeError(
            f"Could not stage {expected_count} rows for {table}, which is unchanged"
        )

    def count(self, table: str) -> int:
        return int(self._ask(f"SELECT COUNT(*) AS total FROM {table}").first()[0])

    def _steps(self, table: str, column: str) -> list[str]:
        """Return evenly spaced partition bounds between a numeric column's minimum and maximum."""
        query = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {table}"
        low, high = (int(value or 0) for value in self._ask(query).first())
        splits = range(1, self.connections)
        return [str(low + (high + 1 - low) * i // self.connections) for i in splits]

    def _prefixes(self, table: str, column: str) -> list[str]:
        """Return balanced partition bounds for a string column, using portable prefix counts."""
        counts = []
        for length in _PREFIX_LENGTHS:
            # A truncating cast emits one warning per row, which can stall the database.
            prefix_expr = (
                f"CASE WHEN {{fn LENGTH({column})}} > {length} "
                f"THEN {{fn SUBSTRING({column}, 1, {length})}} ELSE {column} END"
            )
            prefix_query = (
                f"SELECT CAST({prefix_expr} AS CHAR({length})) AS cut FROM {table}"
            )
            query = (
                f"SELECT cut, COUNT(*) AS total FROM ({prefix_query}) cuts GROUP BY cut"
            )
            prefix_rows = self._ask(query).dropna().take(_MAX_PREFIXES + 1)
            if not prefix_rows or len(prefix_rows) > _MAX_PREFIXES:
                break
            counts = sorted(
                (prefix.rstrip(" "), int(total)) for prefix, total in prefix_rows
            )
            sizes = [total for _, total in counts]
            if max(sizes) <= max(
                _MAX_PREFIX_FRACTION * sum(sizes) / self.connections, 1
            ):
                break
        ends = list(accumulate(total for _, total in counts))
        splits = range(1, self.connections if counts else 0)
        bounds = (
            counts[bisect_right(ends, ends[-1] * i // self.connections)][0]
            for i in splits
        )
        # Backslash escaping in literals varies by database, so skip bounds that contain one.
        return [
            self._dialect.compileValue(bound) for bound in bounds if "\\" not in bound
        ]

    @contextmanager
    def _staging_table(self, df: DataFrame, column_types: str | None) -> Iterator[str]:
        name = f"staging_{uuid.uuid4().hex[:16]}"
        self.create(name, df.limit(0), column_types)
        try:
            yield name
        finally:
            self._transact(f"DROP TABLE {name}")

    def _columns(self, table: str, df: DataFrame) -> str:
        """Return the columns of ``df`` as a quoted SQL list, using the casing in ``table``."""
        table_cols = {name.lower(): name for name in self._open(table).columns}
        return ", ".join(
            self._dialect.quoteIdentifier(table_cols[c.lower()]) for c in df.columns
        )

    def _write(
        self, table: str, df: DataFrame, mode: str, column_types: str | None = None
    ) -> None:
        options = {"numPartitions": self.connections, "batchsize": 10000}
        if column_types:
            options["createTableColumnTypes"] = column_types
        df.write.options(**options).jdbc(self.url, table, mode, self.properties)

    def _transact(self, *statements: str) -> None:
        java = self.spark._jvm.java
        connection_props = java.util.Properties()
        for name in self.properties.keys() - {"driver"}:
            connection_props.setProperty(name, self.properties[name])
        connection = java.sql.DriverManager.getConnection(self.url, connection_props)
        try:
            connection.setAutoCommit(False)
            for statement in statements:
                connection.createStatement().executeUpdate(statement)
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()

    @property
    def _dialect(self) -> Any:
        return self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)

    def _open(self, table: str) -> DataFrame:
        return self.spark.read.jdbc(self.url, table, properties=self.properties)

    def _ask(self, query: str) -> DataFrame:
        return self._open(f"({query}) answer")
