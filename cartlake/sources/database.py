"""JDBC access to relational databases: parallel full extracts and table overwrites."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartlake.functions.numbers import is_finite

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.cartlake.database"

# Suffix of the companion column that stores a numeric column's NaN and infinite values.
_NON_FINITE = "__non_finite"
# Per-dialect SQL expressions that hash a string key to a non-negative integer.
_KEY_HASHES = {
    "mysql": "CRC32(COALESCE({key}, ''))",
    "mariadb": "CRC32(COALESCE({key}, ''))",
    "postgresql": "(HASHTEXT(COALESCE({key}, '')) & 2147483647)",
}


@dataclass(frozen=True)
class Database:
    """JDBC connection settings. ``split_column`` is an integer partition column in every table."""

    url: str
    user: str | None = None
    password: str | None = field(default=None, repr=False)
    connections: int = 8
    split_column: str | None = None

    @classmethod
    def configured(cls, spark: SparkSession, name: str) -> "Database":
        """Create a ``Database`` from the ``spark.cartlake.database.<name>.*`` settings.

        ``url`` is required. ``user``, ``password``, ``connections`` and ``splitColumn`` are
        optional.
        """
        prefix = f"{SETTINGS_PREFIX}.{name}"
        url = spark.conf.get(f"{prefix}.url", None)
        if url is None:
            raise KeyError(f"Set {prefix}.url to the database's JDBC address")
        return cls(
            url,
            spark.conf.get(f"{prefix}.user", None),
            spark.conf.get(f"{prefix}.password", None),
            int(spark.conf.get(f"{prefix}.connections", str(cls.connections))),
            spark.conf.get(f"{prefix}.splitColumn", None),
        )

    def read_table(
        self, spark: SparkSession, table: str, key: str | None = None
    ) -> DataFrame:
        """Read a full table in parallel, with one partition per connection.

        Range partitioning on ``split_column`` is preferred because it can use an index; otherwise
        rows are hash partitioned on ``key``. If neither is available, a single connection is used
        and a warning is logged. Non-finite values encoded by ``replace_table`` are restored.
        """
        df = self._scan(spark, table, key)
        for companion_column in [
            name for name in df.columns if name.endswith(_NON_FINITE)
        ]:
            numeric_field = df.schema[companion_column.removesuffix(_NON_FINITE)]
            restored = F.coalesce(
                df[companion_column].cast(numeric_field.dataType),
                df[numeric_field.name],
            )
            df = df.withColumn(numeric_field.name, restored).drop(companion_column)
        return df

    def _scan(self, spark: SparkSession, table: str, key: str | None) -> DataFrame:
        if self.split_column:
            column = self._quoted(self.split_column)
            bounds_query = (
                f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}"
            )
            min_value, max_value = self._one_row(spark, bounds_query)
            partition_args = (
                self.split_column,
                min_value or 0,
                (max_value or 0) + 1,
                self.connections,
            )
            return spark.read.jdbc(
                self.url, table, *partition_args, properties=self._properties()
            )
        predicates = self.key_slices(key) if key else None
        if not predicates:
            log.warning("One task reads all of %s; set splitColumn to divide it", table)
        return spark.read.jdbc(
            self.url, table, predicates=predicates, properties=self._properties()
        )

    def key_slices(self, key: str) -> list[str] | None:
        """Return one hash partition predicate per connection, or None for unsupported dialects.

        Every row matches exactly one predicate.
        """
        if self._dialect() not in _KEY_HASHES:
            return None
        hash_expr = _KEY_HASHES[self._dialect()].format(key=self._quoted(key))
        return [
            f"MOD({hash_expr}, {self.connections}) = {n}"
            for n in range(self.connections)
        ]

    def replace_table(self, df: DataFrame, table: str, max_attempts: int = 3) -> None:
        """Overwrite ``table`` with ``df``, dropping and recreating it if it exists.

        If an executor fails just after a task commits, the task retry inserts duplicate rows. A
        row count check detects this and triggers a full rewrite.
        Only PostgreSQL supports NaN and infinity. In other databases, a column containing them
        gets a companion column, ``<name>__non_finite``, that stores them as strings.
        """
        float_columns = [
            name for name, data_type in df.dtypes if data_type in ("double", "float")
        ]
        non_finite_aggs = [F.count_if(~is_finite(df[name])) for name in float_columns]
        expected_count, *non_finite_counts = df.agg(
            F.count("*"), *non_finite_aggs
        ).first()
        for name, non_finite_count in zip(
            float_columns, non_finite_counts, strict=True
        ):
            if non_finite_count and self._dialect() != "postgresql":
                value, finite = df[name], is_finite(df[name])
                non_finite_text = F.when(~finite, value.cast("string"))
                df = df.withColumns(
                    {name + _NON_FINITE: non_finite_text, name: F.when(finite, value)}
                )
        writer = df.write.option("numPartitions", self.connections)
        for _ in range(max_attempts):
            writer.jdbc(self.url, table, "overwrite", self._properties())
            [actual_count] = self._one_row(
                df.sparkSession, f"SELECT COUNT(*) n FROM {table}"
            )
            if actual_count == expected_count:
                return
        raise RuntimeError(
            f"{table} holds {actual_count} rows instead of {expected_count}"
        )

    def _one_row(self, spark: SparkSession, query: str) -> tuple:
        return spark.read.jdbc(
            self.url, f"({query}) q", properties=self._properties()
        ).first()

    def _properties(self) -> dict[str, str]:
        credentials = {"user": self.user, "password": self.password}
        batch_options = {"fetchsize": "10000", "batchsize": "10000"}
        return batch_options | {
            name: value for name, value in credentials.items() if value is not None
        }

    def _dialect(self) -> str:
        return self.url.split(":")[1]

    def _quoted(self, column: str) -> str:
        return (
            f"`{column}`" if self._dialect() in ("mysql", "mariadb") else f'"{column}"'
        )
