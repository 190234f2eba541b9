"""JDBC table sink. Executors write to a staging table, which is applied to the target in a single transaction."""

import hashlib
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, sha2
from pyspark.sql.types import LongType, StringType

from shoptrail.sinks.tables import CLEARED, KeyedStore, KeyedTable, TableSpec, Load
from shoptrail.workspace import cached, is_local_mode

URL_CONFIG_KEY = "spark.shoptrail.jdbc.url"
APPLIED_LOADS_TABLE = "applied_load_series"
# Column type for generated strings such as run IDs and hashes. Other strings have no length limit.
ID_TYPE = "VARCHAR(64)"
STAGE_ID_COLUMN = "stage_id"
MAX_STAGING_ATTEMPTS = 3
EMBEDDED_SETTINGS = {
    "derby.stream.error.method": "java.io.OutputStream.nullOutputStream",
    "derby.storage.pageCacheSize": "20000",
    "derby.system.durability": "test",
}


class JdbcStore(KeyedStore):
    """A JDBC-backed store that uses at most ``connections`` connections per read or write.

    ``options`` (user, password, batchsize, etc.) are passed to both Spark's JDBC source and direct connections.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 10,
    ):
        self.spark = spark
        self.url = url
        self.options = dict(options or {})
        self.connections = connections
        self.create(
            APPLIED_LOADS_TABLE,
            spark.range(0).select(lit("").alias("series"), col("id").alias("number")),
            ["series"],
        )

    @classmethod
    def configured(cls, spark: SparkSession) -> "JdbcStore":
        """Connect to the database set in the Spark config, falling back to a new embedded database."""
        url = spark.conf.get(URL_CONFIG_KEY, None)
        return cls(spark, url) if url else cls.embedded(spark)

    @classmethod
    def embedded(cls, spark: SparkSession) -> "JdbcStore":
        """Create an in-process Derby database for local test runs. No network port is opened."""
        if not is_local_mode(spark):
            raise ValueError(
                f"Executors cannot reach an embedded database; set {URL_CONFIG_KEY}"
            )
        for name, value in EMBEDDED_SETTINGS.items():
            spark._jvm.System.setProperty(name, value)
        return cls(
            spark,
            f"jdbc:derby:{tempfile.mkdtemp(prefix='shoptrail-')}/database;create=true",
            connections=2,
        )

    def table(self, layout: TableSpec) -> "JdbcTable":
        return JdbcTable(self, layout)

    def create(
        self,
        table: str,
        empty_df: DataFrame,
        index_columns: Sequence[str],
        unique: bool = True,
    ) -> None:
        """Create a table with the schema of ``empty_df``, and its index, if they do not exist."""
        column_types = [
            f"{name} {ID_TYPE}"
            for name, dtype in empty_df.dtypes
            if name in index_columns and dtype == "string"
        ]
        self.write(
            empty_df,
            table,
            **(
                {"createTableColumnTypes": ", ".join(column_types)}
                if column_types
                else {}
            ),
        )
        with self.transaction() as txn:
            if index_columns and not txn.has_index(table):
                index_type = "UNIQUE INDEX" if unique else "INDEX"
                txn.execute(
                    f"CREATE {index_type} {table}_keys ON {table} ({_format_column_list(index_columns)})"
                )

    def write(self, df: DataFrame, table: str, **options: str) -> None:
        df.write.format("jdbc").options(**self.source_options(table), **options).mode(
            "append"
        ).save()

    def source_options(self, table: str) -> dict:
        return {
            "numPartitions": self.connections,
            **self.options,
            "url": self.url,
            "dbtable": table,
        }

    @contextmanager
    def transaction(self) -> Iterator["Transaction"]:
        """Yield a transaction that commits on success, or rolls back and re-raises on error."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for name, value in self.options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield Transaction(connection)
            connection.commit()
        except BaseException:
            connection.rollback()
            raise
        finally:
            connection.close()


class Transaction:
    """Executes SQL statements, replacing double quotes with the database's identifier quote character."""

    def __init__(self, connection):
        self._connection = connection
        self._quote = connection.getMetaData().getIdentifierQuoteString()

    def execute(self, sql: str, *parameters: str) -> None:
        self._prepare(sql, parameters).executeUpdate()

    def numbers(self, sql: str, *parameters: str) -> list[int]:
        """Run an aggregate query and return its single row as integers."""
        result_set = self._prepare(sql, parameters).executeQuery()
        result_set.next()
        return [
            result_set.getLong(index + 1)
            for index in range(result_set.getMetaData().getColumnCount())
        ]

    def has_index(self, table: str) -> bool:
        metadata = self._connection.getMetaData()
        stored_name = table.upper() if metadata.storesUpperCaseIdentifiers() else table
        indexes = metadata.getIndexInfo(
            self._connection.getCatalog(), None, stored_name, False, True
        )
        try:
            return indexes.next()
        finally:
            indexes.close()

    def _prepare(self, sql: str, parameters: Sequence[str]):
        statement = self._connection.prepareStatement(sql.replace('"', self._quote))
        for index, parameter in enumerate(parameters, start=1):
            statement.setString(index, parameter)
        return statement


class JdbcTable(KeyedTable):
    """A keyed table that sends only incoming rows over JDBC. The target and staging tables are created on first use.

    String keys are matched on a companion SHA-256 column. This avoids index key length limits and keeps
    matching case-sensitive under any collation.
    """

    def __init__(self, store: JdbcStore, layout: TableSpec):
        super().__init__(store.spark, layout)
        if layout.lowest or layout.highest:
            raise ValueError(f"A database can only sum the values of {layout.name}")
        self._store = store
        self._name = layout.name
        self._staging = f"{layout.name}_stage"
        self._hashes = {
            name: f"{name}_hash"
            for name in self.keys
            if self.schema[name].dataType == StringType()
        }
        self._columns = _format_column_list(
            [*self.schema.names, *self._hashes.values()]
        )
        index_columns = [
            self._hashes.get(name, name)
            for name in dict.fromkeys([layout.partition, *layout.keys])
            if name
        ]
        empty_df = self._for_staging(self._no_rows())
        store.create(
            self._name, empty_df.drop(CLEARED), index_columns, unique=bool(self.keys)
        )
        store.create(
            self._staging,
            empty_df.withColumn(STAGE_ID_COLUMN, lit("")),
            [STAGE_ID_COLUMN, *index_columns],
            unique=False,
        )

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        df = self._load(self._name)
        return (
            df
            if partitions is None
            else df.filter(col(self.layout.partition).isin(list(partitions)))
        )

    @contextmanager
    def look_up(self, df: DataFrame, join_keys: Sequence[str]) -> Iterator[DataFrame]:
        keys_df = self._no_rows().unionByName(
            df.select(*join_keys).distinct(), allowMissingColumns=True
        )
        with self._staged(keys_df) as stage_filter:
            join_clause = (
                f"{self._staging} JOIN {self._name} ON {self._same(join_keys)}"
            )
            with cached(
                self._load(
                    f"(SELECT {self._name}.* FROM {join_clause} WHERE {stage_filter}) found_rows"
                )
            ) as matched_df:
                yield matched_df

    def append(self, df: DataFrame, load: Load | None = None) -> None:
        self._apply(df, load, lambda stage_filter: [self._copy(stage_filter)])

    def insert_new(self, df: DataFrame) -> None:
        not_exists = (
            f"NOT EXISTS (SELECT 1 FROM {self._name} WHERE {self._same(self.keys)})"
        )
        self._apply(
            df.dropDuplicates(self.keys),
            None,
            lambda stage_filter: [f"{self._copy(stage_filter)} AND {not_exists}"],
        )

    def replace_groups(
        self, df: DataFrame, group: Sequence[str], load: Load | None = None
    ) -> None:
        self._apply(
            df,
            load,
            lambda stage_filter: [
                self._delete(stage_filter, group),
                self._copy(stage_filter),
            ],
        )

    def add(self, df: DataFrame, load: Load) -> None:
        from_clause = f"FROM {self._name} WHERE {self._same(self.keys)}"
        assignments = ", ".join(
            f'"{name}" = "{name}" + COALESCE((SELECT "{name}" {from_clause}), 0)'
            for name in self.values
        )
        any_nonzero = " OR ".join(f'"{name}" <> 0' for name in self.values)
        self._apply(
            df.groupBy(self.keys).agg(
                *(F.sum(name).alias(name) for name in self.values)
            ),
            load,
            lambda stage_filter: [
                f"UPDATE {self._staging} SET {assignments} WHERE {stage_filter}",
                self._delete(stage_filter, self.keys),
                f"{self._copy(stage_filter)} AND ({any_nonzero})",
            ],
        )

    def has_load(self, load: Load) -> bool:
        with self._store.transaction() as txn:
            query = f'SELECT COUNT(*) FROM {APPLIED_LOADS_TABLE} WHERE "series" = ? AND "number" >= {load.number:d}'
            return txn.numbers(query, self._series(load)) != [0]

    def _apply(
        self,
        df: DataFrame,
        load: Load | None,
        build_statements: Callable[[str], list[str]],
    ) -> None:
        """Stage ``df``, then execute the statements and record the load in a single transaction."""
        if load and self.has_load(load):
            return
        with self._staged(df) as stage_filter, self._store.transaction() as txn:
            for statement in build_statements(stage_filter):
                txn.execute(statement)
            if load:
                txn.execute(
                    f'DELETE FROM {APPLIED_LOADS_TABLE} WHERE "series" = ?',
                    self._series(load),
                )
                txn.execute(
                    f"INSERT INTO {APPLIED_LOADS_TABLE} VALUES (?, {load.number:d})",
                    self._series(load),
                )

    @contextmanager
    def _staged(self, df: DataFrame) -> Iterator[str]:
        """Write ``df`` to the staging table, yield a SQL predicate for its rows, and delete them on exit.

        A task retried after committing writes duplicate rows. A row count check detects this, and the
        data is staged again under a new ID.
        """
        with cached(self._for_staging(df)) as staging_df:
            expected_count = staging_df.count()
            for _ in range(MAX_STAGING_ATTEMPTS):
                stage_id = uuid.uuid4().hex
                stage_filter = (
                    f"{_format_column_list([STAGE_ID_COLUMN])} = '{stage_id}'"
                )
                try:
                    self._store.write(
                        staging_df.withColumn(STAGE_ID_COLUMN, lit(stage_id)),
                        self._staging,
                    )
                    with self._store.transaction() as txn:
                        [actual_count] = txn.numbers(
                            f"SELECT COUNT(*) FROM {self._staging} WHERE {stage_filter}"
                        )
                    if actual_count == expected_count:
                        yield stage_filter
                        return
                finally:
                    with self._store.transaction() as txn:
                        txn.execute(f"DELETE FROM {self._staging} WHERE {stage_filter}")
        raise RuntimeError(
            f"Could not stage exactly {expected_count} rows for {self._name}"
        )

    def _for_staging(self, df: DataFrame) -> DataFrame:
        hash_columns = {
            hash_name: coalesce(sha2(name, 256), lit(""))
            for name, hash_name in self._hashes.items()
        }
        return self._flagged(df).withColumns(
            hash_columns | {CLEARED: col(CLEARED).cast("int")}
        )

    def _load(self, source: str) -> DataFrame:
        """Read ``source``, partitioning the read by ranges of the table's first bigint key, if any."""
        reader = self.spark.read.format("jdbc").options(
            **self._store.source_options(source)
        )
        column = next(
            (
                name
                for name in self.keys
                if isinstance(self.schema[name].dataType, LongType)
            ),
            None,
        )
        if column:
            with self._store.transaction() as txn:
                lower_bound, upper_bound = txn.numbers(
                    f'SELECT MIN("{column}"), MAX("{column}") FROM {source}'
                )
            reader = reader.options(
                partitionColumn=column, lowerBound=lower_bound, upperBound=upper_bound
            )
        return self._conform(reader.load())

    def _series(self, load: Load) -> str:
        return hashlib.sha256(f"{self._name}/{load.series}".encode()).hexdigest()

    def _same(self, columns: Sequence[str]) -> str:
        join_columns = (self._hashes.get(name, name) for name in columns)
        return " AND ".join(
            f'{self._staging}."{name}" = {self._name}."{name}"' for name in join_columns
        )

    def _copy(self, stage_filter: str) -> str:
        select_sql = f'SELECT {self._columns} FROM {self._staging} WHERE {stage_filter} AND "{CLEARED}" = 0'
        return f"INSERT INTO {self._name} ({self._columns}) {select_sql}"

    def _delete(self, stage_filter: str, join_keys: Sequence[str]) -> str:
        subquery = f"SELECT 1 FROM {self._staging} WHERE {stage_filter} AND {self._same(join_keys)}"
        return f"DELETE FROM {self._name} WHERE EXISTS ({subquery})"


def _format_column_list(columns: Sequence[str]) -> str:
    return ", ".join(f'"{name}"' for name in columns)
