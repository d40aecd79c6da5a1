"""Relational databases over JDBC: partitioned reads, typed writes and
transactional loads.

Reads split the query into ``num_partitions`` range predicates on a
numeric, date or timestamp column, so every task fetches its slice and
no machine holds the whole result. Writes go out in parallel from every
partition with ``batchsize`` rows per insert batch.

Spark commits JDBC writes per partition, which is not one transaction.
``load_in_transaction`` therefore first writes the rows to a staging table
in parallel and then, in one database transaction, optionally deletes,
inserts from the staging table and drops it. The rows move inside the
database; none passes through the Spark driver.
"""

from __future__ import annotations

import re
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class JdbcSource:
    """Connection settings of one database.

    ``properties`` carries ``user``/``password`` and driver options; they
    are passed as reader/writer options and never placed in data.
    """

    url: str
    driver: str | None = None
    properties: dict = field(default_factory=dict)

    def options(self) -> dict:
        opts = dict(self.properties)
        opts["url"] = self.url
        if self.driver:
            opts["driver"] = self.driver
        return opts


def derby_memory(name: str) -> JdbcSource:
    """An embedded in-memory Derby database visible to every task of a local session."""
    return JdbcSource(url=f"jdbc:derby:memory:{name};create=true", driver="org.apache.derby.iapi.jdbc.AutoloadedDriver")


def read_query(spark: SparkSession, db: JdbcSource, query: str, partition_column: str | None = None,
               lower_bound=None, upper_bound=None, num_partitions: int = 1, fetchsize: int = 10_000,
               custom_schema: str | None = None, slices: list[str] | None = None) -> DataFrame:
    """Run ``query`` on ``db`` and return its result, read in ``num_partitions`` parallel slices.

    Slicing needs ``partition_column`` with its bounds (see ``bounds``); the
    bounds only shape the slices, rows outside them are still read.
    ``slices`` gives the predicates of the slices instead (see ``even_slices``).
    Timestamps come back as wall-clock ``timestamp_ntz`` values.
    """
    if slices:
        options = db.options() | {"fetchsize": str(fetchsize), "preferTimestampNTZ": "true"}
        options |= {"customSchema": custom_schema} if custom_schema else {}
        return spark.read.jdbc(options.pop("url"), f"({query}) q", predicates=slices, properties=options)
    r = (spark.read.format("jdbc").options(**db.options())
         .option("dbtable", f"({query}) q").option("fetchsize", fetchsize)
         .option("preferTimestampNTZ", True))
    if custom_schema:
        r = r.option("customSchema", custom_schema)
    if partition_column and num_partitions > 1 and lower_bound is not None and upper_bound is not None:
        r = (r.option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
             .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions))
    return r.load()


def bounds(spark: SparkSession, db: JdbcSource, query: str, column: str):
    """(min, max) of ``column`` over ``query``, computed by the database."""
    row = (spark.read.format("jdbc").options(**db.options())
           .option("dbtable", f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) b) m")
           .option("preferTimestampNTZ", True).load().first())
    return row["LO"] if "LO" in row.asDict() else row["lo"], row["HI"] if "HI" in row.asDict() else row["hi"]


def _rows(spark: SparkSession, db: JdbcSource, query: str) -> list[list[tuple[str, bool]]]:
    """The rows of a small result, each value as text with a mark for numbers."""
    conn = _connection(spark, db)
    try:
        found = conn.createStatement().executeQuery(query)
        types, rows = found.getMetaData(), []
        numeric = [types.getColumnClassName(k + 1).rsplit(".", 1)[-1] in ("Integer", "Long", "Short", "BigDecimal", "Double", "Float")
                   for k in range(types.getColumnCount())]
        while found.next():
            rows.append([(found.getString(k + 1), n) for k, n in enumerate(numeric)])
        return rows
    finally:
        conn.close()


def even_slices(spark: SparkSession, db: JdbcSource, query: str, columns: list[str], n: int) -> list[str]:
    """Predicates that cut the result of ``query`` into up to ``n`` parts of about the same number of rows.

    The database sorts by ``columns``, which may be text and may repeat, and
    names the rows where a new part begins; a value that many rows share is
    cut by the next column. Each row is in exactly one part; rows with a null
    in one of the columns are in the first.
    """
    names = [quote(c) for c in columns]
    total = int(_rows(spark, db, f"SELECT COUNT(*) FROM ({query}) c")[0][0][0])
    cuts = []
    for k in range(1, n):
        [cut] = _rows(spark, db, f"SELECT {', '.join(names)} FROM ({query}) s ORDER BY {', '.join(names)} "
                                 f"OFFSET {total * k // n} ROWS FETCH NEXT 1 ROWS ONLY") or [None]
        if cut and all(v is not None for v, _ in cut) and cut not in cuts:
            cuts.append(cut)

    def from_cut(cut) -> str:
        """True for the cut's row and all rows after it."""
        value = [v if number else "'" + v.replace("'", "''") + "'" for v, number in cut]
        test = f"{names[-1]} >= {value[-1]}"
        for name, v in reversed(list(zip(names[:-1], value[:-1]))):
            test = f"({name} > {v} OR ({name} = {v} AND {test}))"
        return test

    complete = " AND ".join(f"{c} IS NOT NULL" for c in names)
    tests = [from_cut(c) for c in cuts]
    parts = [" AND ".join([complete] + ([t] if t else []) + ([f"NOT ({after})"] if after else []))
             for t, after in zip([None] + tests, tests + [None])]
    parts[0] = f"({parts[0]}) OR NOT ({complete})"
    return parts


def write_table(df: DataFrame, db: JdbcSource, table: str, mode: str = "append", column_types: str | None = None,
                table_options: str | None = None, batchsize: int = 100_000, truncate: bool = False,
                num_partitions: int | None = None) -> None:
    """Insert ``df`` into ``table`` by column name, ``batchsize`` rows per insert batch.

    ``column_types`` declares the target's SQL types when Spark creates the
    table; ``table_options`` is appended to ``CREATE TABLE`` (e.g. an engine
    clause); ``truncate`` keeps the table definition on overwrite.
    """
    w = df.write.format("jdbc").options(**db.options()).option("dbtable", table).option("batchsize", batchsize)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    if table_options:
        w = w.option("createTableOptions", table_options)
    if truncate:
        w = w.option("truncate", True)
    if num_partitions:
        w = w.option("numPartitions", num_partitions)
    w.mode(mode).save()


def _connection(spark: SparkSession, db: JdbcSource):
    jvm = spark._jvm
    if db.driver:
        jvm.java.lang.Class.forName(db.driver)
    props = jvm.java.util.Properties()
    for k, v in db.properties.items():
        props.setProperty(str(k), str(v))
    return jvm.java.sql.DriverManager.getConnection(db.url, props)


def execute(spark: SparkSession, db: JdbcSource, statements: list[str]) -> None:
    """Run ``statements`` in one transaction on ``db``; all or nothing."""
    conn = _connection(spark, db)
    try:
        conn.setAutoCommit(False)
        st = conn.createStatement()
        try:
            for s in statements:
                st.execute(s)
            conn.commit()
        except Exception:
            conn.rollback()
            raise
        finally:
            st.close()
    finally:
        conn.close()


def table_exists(spark: SparkSession, db: JdbcSource, table: str) -> bool:
    conn = _connection(spark, db)
    try:
        md = conn.getMetaData()
        for name in (table, table.upper()):
            rs = md.getTables(None, None, name, None)
            try:
                if rs.next():
                    return True
            finally:
                rs.close()
        return False
    finally:
        conn.close()


def quote(identifier: str) -> str:
    """A double-quoted SQL identifier; the name is validated rather than escaped."""
    if not re.fullmatch(r"[A-Za-z_][A-Za-z0-9_]*", identifier):
        raise ValueError(f"unsupported identifier: {identifier!r}")
    return f'"{identifier}"'


def create_table_if_absent(spark: SparkSession, db: JdbcSource, table: str, column_ddl: str,
                           table_options: str = "") -> bool:
    """Create ``table`` with ``column_ddl`` unless it exists; an existing table is left untouched."""
    if table_exists(spark, db, table):
        return False
    execute(spark, db, [f"CREATE TABLE {quote(table)} ({column_ddl}) {table_options}".strip()])
    return True


def load_in_transaction(spark: SparkSession, df: DataFrame, db: JdbcSource, table: str, columns: list[str], column_ddl: str,
                        delete_where: str | None = None, truncate: bool = False, batchsize: int = 100_000,
                        table_options: str = "") -> None:
    """Load ``df`` into ``table``: stage in parallel, then create, delete and insert in one transaction.

    The table is created with ``column_ddl`` when it is absent.
    ``delete_where`` (SQL text over the target) removes the rows being
    replaced; ``truncate`` removes all rows. On any failure the target keeps
    its previous rows, and an absent target stays absent.
    """
    staging = f"stage_{uuid.uuid4().hex[:16]}"
    cols = ", ".join(quote(c) for c in columns)
    execute(spark, db, [f"CREATE TABLE {quote(staging)} ({column_ddl})"])
    try:
        write_table(df.select(*columns), db, quote(staging), mode="append", batchsize=batchsize)
        stmts = [] if table_exists(spark, db, table) else [f"CREATE TABLE {quote(table)} ({column_ddl}) {table_options}".strip()]
        if truncate:
            stmts.append(f"DELETE FROM {quote(table)}")
        elif delete_where:
            stmts.append(f"DELETE FROM {quote(table)} WHERE {delete_where}")
        stmts.append(f"INSERT INTO {quote(table)} ({cols}) SELECT {cols} FROM {quote(staging)}")
        execute(spark, db, stmts)
    finally:
        execute(spark, db, [f"DROP TABLE {quote(staging)}"])


def read_table(spark: SparkSession, db: JdbcSource, table: str) -> DataFrame:
    return (spark.read.format("jdbc").options(**db.options()).option("dbtable", quote(table))
            .option("preferTimestampNTZ", True).load())
