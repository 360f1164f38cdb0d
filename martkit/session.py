"""Session helpers: a local session for development and the shared folders a job writes to.

On a cluster the session comes from the platform, with ``spark.checkpoint.dir`` and
``spark.sql.warehouse.dir`` pointing at shared storage. Jobs read those settings from the
session; only a local development session fills them in when they are missing.
"""

from __future__ import annotations

import tempfile
import uuid
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timezone

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

LOCAL_CONF = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

_COPIES: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def local_session(cores: int = 8, shuffle_partitions: int = 8, app_name: str = "martkit",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """A ``local[cores]`` session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app_name)
    conf = dict(LOCAL_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting a private one only in local mode.

    A cluster names a shared folder in ``spark.checkpoint.dir``; that is used as it is.
    A local session without one gets a fresh temporary folder, which is safe there
    because driver and executors share one machine.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="martkit-ckpt-"))
    return sc.getCheckpointDir()


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage.

    Used where later steps must see exactly the same rows and partitions as earlier
    ones (rank keys) and where recomputation after a lost executor must not change them.
    Callers checkpoint small results (dimension members), so keeping them is cheap.
    """
    ensure_checkpoint_dir(df.sparkSession)
    # Writing a checkpoint runs the plan a second time unless its rows are kept; keeping
    # them (spilling to disk if needed) means the input is read and computed once.
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        saved = kept.checkpoint(eager=True)
    finally:
        kept.unpersist()
    _note_copy(saved._jdf.queryExecution().analyzed().rdd().getCheckpointFile().get())
    return saved


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Like ``checkpoint`` this cuts the lineage and fixes the rows, but it is written
    column-wise and in parallel, which is much cheaper for wide rows. The folder is new
    for every call, so concurrent jobs never share one.
    """
    spark = df.sparkSession
    path = f"{shared_root(spark)}/martkit-tables/{new_run_id()}"
    df.write.parquet(path)
    _note_copy(path)
    return spark.read.parquet(path)


def _note_copy(path: str) -> None:
    copies = _COPIES.get()
    if copies is not None:
        copies.append(path)


@contextmanager
def temporary_copies(spark: SparkSession):
    """Remove what ``checkpoint`` and ``materialize`` write inside the block when it ends.

    Only for steps whose results are written elsewhere by then: DataFrames over such a copy can't
    be read afterwards. Copies that other jobs or other threads make are left alone.
    """
    before, copies = _COPIES.get(), []
    _COPIES.set(copies)
    try:
        yield
    finally:
        _COPIES.set(before)
        for path in copies:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def small_methods(spark: SparkSession):
    """Let Spark compile the steps of wide rows one by one inside the block.

    Spark otherwise makes one method of all steps of a stage. The Java VM only interprets methods of
    more than 8000 bytes, which rows with dozens of columns reach, and that is slow.
    """
    name = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "8000")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shared_root(spark: SparkSession) -> str:
    """Folder for the job's own intermediate tables: the session's checkpoint folder."""
    return ensure_checkpoint_dir(spark).rstrip("/")


def warehouse_root(spark: SparkSession) -> str:
    """Folder under which published marts are written: the session's warehouse."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_id() -> str:
    """A unique, sortable name for one run of a job."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{stamp}-{uuid.uuid4().hex[:8]}"


def run_concurrently(tasks: dict):
    """Run independent driver-side steps (each submitting its own Spark jobs) at once.

    Building several small dimensions is mostly job scheduling; running them side by
    side lets their tasks share the cluster instead of waiting for each other.
    """
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=max(1, len(tasks))) as pool:
        # Each step notes the copies it makes where its caller does.
        futures = {name: pool.submit(copy_context().run, fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
