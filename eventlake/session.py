"""Session settings the jobs rely on, and the shared folder they write scratch tables to."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings every job needs to give right results:
#  - archive hours and days are UTC periods;
#  - a JSON field of the wrong type must read as null on its own, not void the event.
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.json.enablePartialResults": "true",
    # Of a key that an object repeats, the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Whether a query's shuffle files are removed as soon as it has run.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# How many bytes of rows go to a Python worker at once.
BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings every job depends on; returns the same session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def send_small_batches(spark: SparkSession) -> None:
    """Have texts sent to Python in batches of about 1 MB, unless the session names a size.

    By default only the number of rows is limited, so a worker holds ten
    thousand texts at once, however long, and several copies of them.
    """
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, "1m")


def build_session(app_name: str = "eventlake", master: str | None = None, **conf: str) -> SparkSession:
    """A session with adaptive execution on and the required settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        # Upserts checkpoint each merged batch; remove those files once unused.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.checkpoint.compress": "true",
        # Streaming counts keep one state row per key; RocksDB holds it off-heap.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        **REQUIRED_CONF,
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return prepare(builder.getOrCreate())


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that must cut lineage or stage a table write there, never to a
    machine-local temporary folder.  Where the session names none, a folder
    under the session's warehouse (its storage for managed tables) is set as
    the checkpoint folder instead.
    """
    checkpoint = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not checkpoint:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        checkpoint = f"{warehouse}/eventlake-checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint)
    return checkpoint.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run."""
    return f"{shared_dir(spark)}/eventlake/{label}-{uuid.uuid4().hex[:12]}"


def settle(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it in the cluster's shared checkpoint folder.

    Later steps read the stored rows, so they neither repeat the work nor
    depend on the executors that did it.  The shuffle files of the step go when
    it ends; otherwise a job of many steps would fill the executors' disks.
    """
    shared_dir(df.sparkSession)
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES, "false")
    conf.set(FREE_SHUFFLES, "true")
    try:
        once = df.select("*")  # the setting holds for plans made from now on
    finally:
        conf.set(FREE_SHUFFLES, before)
    return once.checkpoint()


def run_together(spark: SparkSession, jobs: Iterable[Callable[[], object]], most: int = 8) -> None:
    """Run independent Spark jobs side by side, at most ``most`` at a time.

    Small jobs leave most of a cluster idle; several at once fill it.  The
    first failure is raised once the jobs already started have ended, and jobs
    not started yet are left out.
    """
    with ThreadPoolExecutor(most) as pool:
        started = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        try:
            for job in started:
                job.result()
        finally:
            for job in started:
                job.cancel()


@contextmanager
def staged(df: DataFrame, label: str, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """``df`` computed once and stored in a fresh folder, which is removed at the end or on failure.

    Reads within the context take only the folders and columns they use.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    try:
        df.write.partitionBy(*partition_by).parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
