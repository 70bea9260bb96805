"""Spark session setup, the shared directory, and caching and checkpointing helpers."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quarterbell.storage import Storage

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Cached plans and micro-batches run in cloned sessions. With per-session class loaders, or the
    # default 100-entry codegen cache, they would repeatedly recompile the same generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for these jobs. Job results do not depend on this tuning."""
    builder = SparkSession.builder.appName("quarterbell")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_SESSION_SETTINGS, **(settings or {})}).getOrCreate()
    if _is_local(spark) and not spark.conf.get(_SHUFFLE_PARTITIONS, None):
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="quarterbell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique path under the shared directory."""
    if output_dir:
        return str(output_dir).rstrip("/")
    return f"{get_shared_dir(spark)}/quarterbell-{uuid.uuid4().hex}"


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get(_SHUFFLE_PARTITIONS))


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty and prunes from plans."""
    return spark.createDataFrame([], schema).limit(0)


def with_column_computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that downstream filters can read without re-evaluating its expression."""
    return rows.withColumn(name, F.explode(F.array(value)))


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, truncating lineage. Survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_without_stats(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but also discard the plan's size statistics.

    Needed for iterative self-joins: each squares the size estimate, until computing it stalls.
    """
    return _read_back_parquet(rows, resolve_output_dir(rows.sparkSession, None))


@contextmanager
def scratch_folder(spark: SparkSession) -> Iterator[str]:
    """Create a temporary directory under the shared directory and delete it on exit."""
    shared_dir = get_shared_dir(spark)
    with Storage(spark, shared_dir).staging_folder(shared_dir) as scratch_dir:
        yield scratch_dir


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` in a temporary Parquet table that is deleted on exit.

    Unlike a cache, the table is compressed and is split into partitions by size on read.
    """
    with scratch_folder(rows.sparkSession) as scratch_dir:
        yield _read_back_parquet(rows, f"{scratch_dir}/rows")


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several outputs, and unpersist on exit.

    The cache is materialized eagerly. Otherwise each scan of the cold cache starts its own stage
    to populate it.
    """
    rows.persist()
    try:
        rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so none waits on another's straggler tasks."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a scan across all cores, for rows that are expensive to decode.

    A scan that already has enough partitions is returned as is, so large inputs are not shuffled.
    """
    parallelism = scan.sparkSession.sparkContext.defaultParallelism
    return (
        scan
        if scan.rdd.getNumPartitions() >= parallelism
        else scan.repartition(parallelism, key)
    )


def _read_back_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
