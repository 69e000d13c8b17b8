"""JDBC access to relational databases. Connection settings always come from the caller."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from hoopline.sources.scratch import materialize, is_local_mode

SETTINGS_PREFIX = "spark.hoopline.jdbc."

# Derby reports a successful database drop by raising an exception with this SQLSTATE.
_DERBY_DROPPED_SQLSTATE = "08006"


def fetch_rows(result_set, *columns: str) -> list[tuple]:
    """Fetch the given columns of a small JDBC result set as strings."""
    return [
        tuple(map(result_set.getString, columns)) for _ in iter(result_set.next, False)
    ]


def quote_identifier(*parts: str) -> str:
    """Build a qualified SQL identifier, quoting and escaping each part."""
    return ".".join('"' + part.replace('"', '""') + '"' for part in parts)


@dataclass(frozen=True)
class Database:
    """JDBC client for ``url`` that uses at most ``max_connections`` concurrent connections.

    Tables are resolved in ``schema`` (case-sensitive), or in the connection's default if unset.
    """

    spark: SparkSession
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    max_connections: int = 16
    schema: str | None = None

    @property
    def prefix(self) -> str:
        """The schema qualifier for table names, or an empty string if no schema is set."""
        return f"{quote_identifier(self.schema)}." if self.schema else ""

    @property
    def is_derby(self) -> bool:
        """Whether this is Apache Derby, whose string types need special handling."""
        return self.url.startswith("jdbc:derby:")

    @contextmanager
    def transaction(self):
        """Yield a JDBC connection, committing on success and rolling back on error."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
                connection.commit()
            finally:
                connection.rollback()

    def execute(self, *statements: str) -> None:
        """Execute DDL or DML statements in a single transaction."""
        with self.transaction() as connection:
            for statement in statements:
                connection.createStatement().execute(statement)

    def has_schema(self) -> bool:
        """Return whether the configured schema exists."""
        with self._connection() as connection:
            schemas = fetch_rows(connection.getMetaData().getSchemas(), "TABLE_SCHEM")
        return (self.schema,) in schemas

    def create_schema(self) -> None:
        """Create the configured schema if it does not exist."""
        if self.schema and not self.has_schema():
            self.execute(f"CREATE SCHEMA {quote_identifier(self.schema)}")

    def columns(self, table: str) -> list[str]:
        """Return the column names of ``table`` (unquoted), or an empty list if it is missing."""
        with self._connection() as connection:
            metadata = connection.getMetaData()
            schema = self.schema or connection.getSchema()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            result_set = metadata.getColumns(None, schema, stored_name, None)
            rows = fetch_rows(result_set, "TABLE_SCHEM", "TABLE_NAME", "COLUMN_NAME")
        return [
            column for *table_id, column in rows if table_id == [schema, stored_name]
        ]

    def append(self, df: DataFrame, table: str) -> None:
        """Batch-insert ``df`` from the executors, with one transaction per task."""
        writer = df.write.options(numPartitions=self.max_connections, batchsize=10_000)
        writer.jdbc(self.url, self.prefix + table, "append", dict(self.properties))

    def read(self, sql: str, predicates: Sequence[str]) -> DataFrame:
        """Run ``sql`` in the database and return the result as a DataFrame.

        Each predicate defines one partition, so every row must match exactly one of them. Filter
        pushdown is disabled for Derby, where string comparisons are inexact or unsupported.
        """
        push_filters = str(not self.is_derby).lower()
        options = {
            "fetchsize": "10000",
            "pushDownPredicate": push_filters,
            **self.properties,
        }
        subquery = f"({sql}) answer"
        return self.spark.read.jdbc(
            self.url, subquery, predicates=predicates, properties=options
        )

    def first_row(self, sql: str) -> list:
        """Fetch the single row of an aggregate query without running a Spark job."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(sql)
            result_set.next()
            num_columns = result_set.getMetaData().getColumnCount()
            return [result_set.getObject(index + 1) for index in range(num_columns)]

    def count(self, table: str) -> int:
        """Return the number of rows in ``table``."""
        return self.first_row(f"SELECT COUNT(*) FROM {self.prefix}{table}")[0]

    @contextmanager
    def _connection(self):
        jvm = self.spark._jvm
        if class_name := self.properties.get("driver"):
            jvm.org.apache.spark.sql.execution.datasources.jdbc.DriverRegistry.register(
                class_name
            )
        properties = jvm.java.util.Properties()
        for name, value in self.properties.items():
            properties.setProperty(name, value)
        connection = jvm.java.sql.DriverManager.getConnection(self.url, properties)
        try:
            yield connection
        finally:
            connection.close()


def get_configured_database(spark: SparkSession) -> Database | None:
    """Return the database configured by ``spark.hoopline.jdbc.url``, or None if it is unset.

    The ``schema`` setting under the same prefix selects the schema. All other settings, such as
    ``user``, are passed as connection properties.
    """
    settings = {
        name.removeprefix(SETTINGS_PREFIX): value
        for name, value in spark.conf.getAll.items()
        if name.startswith(SETTINGS_PREFIX)
    }
    url = settings.pop("url", None)
    schema = settings.pop("schema", None)
    return Database(spark, url, settings, schema=schema) if url else None


@contextmanager
def in_process_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a temporary in-memory Derby database for a dry run, and drop it on exit."""
    if not is_local_mode(spark):
        raise RuntimeError(
            f"executors cannot see an in-process database; set {SETTINGS_PREFIX}url"
        )
    # Derby would otherwise leave a log file in the working directory.
    spark._jvm.System.getProperties().putIfAbsent(
        "derby.stream.error.method", "java.io.OutputStream.nullOutputStream"
    )
    url = f"jdbc:derby:memory:hoopline_{uuid.uuid4().hex}"
    Database(spark, f"{url};create=true").execute()
    try:
        yield Database(spark, url)
    finally:
        try:
            Database(spark, f"{url};drop=true").execute()
        except Py4JJavaError as error:
            if error.java_exception.getSQLState() != _DERBY_DROPPED_SQLSTATE:
                raise


def run_on_database(
    spark: SparkSession,
    operation: Callable[[Database], DataFrame],
    database: Database | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Run ``operation`` on ``database`` or the configured one, optionally overriding the schema.

    If neither is available, do a dry run on a temporary in-process database and materialize the
    result before that database is dropped.
    """
    if target := database or get_configured_database(spark):
        return operation(replace(target, schema=schema or target.schema))
    with in_process_database(spark) as tmp_db:
        return materialize(
            operation(replace(tmp_db, schema=schema or f"trial_{uuid.uuid4().hex}"))
        )
