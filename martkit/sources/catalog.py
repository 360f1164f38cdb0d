"""Publishing mart tables in the session catalog, safely under reruns and stops.

Every run writes each table into a new folder of its own (``<root>/<table>/run=<id>``).
Published tables are views of such folders, and a record under the root says which run each
of them shows. One new record switches all tables of a run, so that readers never join the
keys of one run with the labels of another. A run that fails or is stopped part way leaves the
published tables as they were, and a rerun replaces them whole: nothing is appended twice and no
half-written table is visible.

Error tables are append-only across runs. A run writes its refused rows under its own
``run_id`` partition; they become visible only once the run commits, by writing one
marker row at the very end. The error table is a view over committed runs only, so a
stopped run's rows never show.

Old version folders are left in place for readers that still hold them. A job that loads
several times can drop its own older versions with ``keep_newest``; folders of other jobs
are never removed.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from martkit.session import new_run_id, warehouse_root

PUBLISHED = "number long, table_name string, run_id string, folder string, columns string"


@dataclass
class MartStore:
    """Where one run of a job writes: a root folder and the run's own id."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=new_run_id)
    written: dict[str, str] = field(default_factory=dict)  # version folders made by this object

    def version_path(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}/run={self.run_id}"

    def table_folder(self, table: str) -> str:
        return f"{self.root}/{table.replace('.', '/')}"

    @property
    def runs_folder(self) -> str:
        return f"{self.root}/_committed_runs"


def store_for(spark: SparkSession, name: str, root: str | None = None) -> MartStore:
    """A store under ``root`` with a fresh run id; by default under ``<warehouse>/<name>``.

    A catalog in memory is seen by its own application only. Each such application gets a folder of
    its own there, so that several can share a warehouse without switching each other's tables.
    """
    if not root:
        root = f"{warehouse_root(spark)}/{name}"
        if spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory":
            # Local applications are named by their start time only, which two may share.
            root = f"{root}/{spark.sparkContext.applicationId}-{os.getpid()}"
    return MartStore(spark, root.rstrip("/"))


def ensure_namespaces(spark: SparkSession, names: list[str]) -> None:
    for name in names:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast ``df``'s columns to a declared schema, by name."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _published_folder(store: MartStore) -> str:
    return f"{store.root}/_published"


def published_versions(store: MartStore) -> tuple[int, dict[str, tuple[str, str, str]]]:
    """The number of the newest publication and, for each table, its run, folder and schema (DDL)."""
    spark, folder = store.spark, _published_folder(store)
    spark.createDataFrame([], PUBLISHED).write.mode("ignore").parquet(folder)
    newest = spark.sql(f"""
        SELECT * FROM parquet.`{folder}` WHERE number = (SELECT max(number) FROM parquet.`{folder}`)""").collect()
    return (newest[0]["number"] if newest else 0,
            {r["table_name"]: (r["run_id"], r["folder"], r["columns"]) for r in newest})


def read_published(store: MartStore) -> dict[str, DataFrame]:
    """All published tables, surely of one publication, also while another run is published."""
    return {table: store.spark.read.schema(StructType.fromDDL(columns)).parquet(folder)
            for table, (_run, folder, columns) in published_versions(store)[1].items()}


def _show(spark: SparkSession, table: str, columns: StructType, folder: str, otherwise: str | None = None,
          condition: str = "true") -> None:
    """Define ``table`` as the rows in ``folder`` if ``condition`` holds, else those in ``otherwise``."""
    names = ", ".join(f"`{f.name}`" for f in columns.fields)
    rows = f"SELECT {names} FROM parquet.`{folder}`"
    if otherwise:
        rows = f"{rows} WHERE {condition} UNION ALL SELECT {names} FROM parquet.`{otherwise}` WHERE NOT {condition}"
    spark.sql(f"CREATE OR REPLACE VIEW {table} AS {rows}")


def _empty(store: MartStore, table: str, schema: StructType) -> str:
    """A folder without rows, which ``table`` shows before its first publication."""
    path = f"{store.table_folder(table)}/empty"
    store.spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return path


def ensure_table(store: MartStore, table: str, schema: StructType) -> None:
    """Create ``table`` with its declared schema, empty, only if it does not exist yet."""
    if store.spark.catalog.tableExists(table):
        return
    ensure_namespaces(store.spark, [table.split(".")[0]])
    _show(store.spark, table, schema, _empty(store, table, schema))


def write_version(store: MartStore, table: str, df: DataFrame) -> str:
    """Write this run's version of ``table``; nothing is published yet."""
    path = store.version_path(table)
    df.write.mode("overwrite").parquet(path)
    store.written[table] = path
    return path


def write_addition(store: MartStore, table: str, df: DataFrame) -> str:
    """Write rows to be added to a published table, without writing its present rows again.

    Returns what ``point_tables`` takes as the table's folder: a pattern that names the present
    folders and the new one. Nothing is published yet.
    """
    path = write_version(store, table, df)
    current = published_versions(store)[1].get(table)
    if current is None:
        return path
    start = f"{store.table_folder(table)}/run="
    runs = current[1].removeprefix(start).strip("{}")
    if not current[1].startswith(start) or "/" in runs:
        raise ValueError(f"{table} can't be added to: its rows lie in {current[1]}")
    return f"{start}{{{runs},{store.run_id}}}"


def remove_own_folder(store: MartStore, folder: str) -> None:
    """Delete a folder inside a version that ``store`` itself has written."""
    if not any(folder == own or folder.startswith(f"{own}/") for own in store.written.values()):
        raise ValueError(f"not written by this run: {folder}")
    path = store.spark._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(store.spark._jsc.hadoopConfiguration()).delete(path, True)


def keep_newest(runs: list[MartStore], keep: int) -> None:
    """Delete the version folders of all but the last ``keep`` completed ``runs`` of this job.

    Call it after publishing, so the published tables read the newest run. Error tables
    keep the rows of every run.
    """
    if keep < 1:
        raise ValueError("the published run must be kept")
    for store in runs[:-keep]:
        for table, folder in list(store.written.items()):
            remove_own_folder(store, folder)
            del store.written[table]


def point_tables(store: MartStore, paths: dict[str, tuple[str, StructType]],
                 on_change: Callable[[str], None] | None = None) -> None:
    """Switch all given tables to their newly written versions at once.

    Every table first gets a definition that shows its old rows until the publication is
    recorded and its new rows from then on. Adding the record, one small file, switches them all;
    then the definitions are made plain again. A stop at any point leaves the tables of one
    publication, and the next one carries on from there. A table whose columns change can't show
    both versions; it follows directly after the others.

    ``on_change`` is called after each of these changes. One job at a time publishes into a root.
    """
    spark, done = store.spark, on_change or (lambda _what: None)
    last, current = published_versions(store)
    ensure_namespaces(spark, sorted({table.split(".")[0] for table in paths}))
    recorded = f"(SELECT max(number) > {last} FROM parquet.`{_published_folder(store)}`)"
    for table, (path, columns) in paths.items():
        _run, folder, ddl = current.get(table) or (None, _empty(store, table, columns), columns.toDDL())
        if StructType.fromDDL(ddl).simpleString() == columns.simpleString():
            _show(spark, table, columns, path, folder, recorded)
            done(table)
    everything = current | {table: (store.run_id, path, columns.toDDL()) for table, (path, columns) in paths.items()}
    rows = [(last + 1, table, *version) for table, version in everything.items()]
    spark.createDataFrame(rows, PUBLISHED).coalesce(1).write.mode("append").parquet(_published_folder(store))
    done("record")
    for table, (path, columns) in paths.items():
        _show(spark, table, columns, path)
        done(table)


def publish(store: MartStore, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every table's new version first, then point the catalog at all of them.

    A published table takes the columns and types of the rows given, also where an earlier
    version had others. Callers with a declared schema ``conform`` their rows to it.
    """
    spark = store.spark
    written = {}
    for table, df in tables.items():
        path = write_version(store, table, df)
        written[table] = (path, spark.read.parquet(path).schema)
    point_tables(store, written)
    return {t: spark.table(t) for t in tables}


# Append-only error tables ------------------------------------------------------------------

def stage_errors(store: MartStore, table: str, rows: DataFrame) -> None:
    """Write this run's refused rows for ``table``; they stay hidden until ``commit_run``."""
    rows.write.mode("overwrite").parquet(f"{store.table_folder(table)}/run_id={store.run_id}")


def commit_run(store: MartStore) -> None:
    """Mark the run complete, making its staged error rows visible."""
    marker = store.spark.createDataFrame([(store.run_id,)], "run_id string")
    marker.write.mode("overwrite").parquet(f"{store.runs_folder}/run={store.run_id}")


def error_view(store: MartStore, table: str, schema: StructType) -> DataFrame:
    """(Re)define ``table`` as a view over the error rows of committed runs only."""
    spark = store.spark
    ensure_namespaces(spark, [table.split(".")[0]])
    folder = store.table_folder(table)
    empty = f"{folder}/run_id=none"
    spark.createDataFrame([], schema).write.mode("ignore").parquet(empty)
    spark.createDataFrame([], "run_id string").write.mode("ignore").parquet(f"{store.runs_folder}/run=none")
    cols = ", ".join(f"e.`{f.name}`" for f in schema.fields)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {table} AS
        SELECT {cols} FROM parquet.`{folder}` e
        WHERE e.run_id IN (SELECT run_id FROM parquet.`{store.runs_folder}`)""")
    return spark.table(table)

