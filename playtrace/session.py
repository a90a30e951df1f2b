"""Spark session setup, shared scratch storage and job execution helpers."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, reduce
from tempfile import TemporaryDirectory

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from playtrace.sources.files import Location, ScratchFolder

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One build compiles several hundred classes; the default cache of 100 would never be hit.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # A small shuffle can still write many files, so keep enough partitions to use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
}

_scratch_scope: ContextVar[ScratchFolder | None] = ContextVar(
    "scratch scope", default=None
)


def start_session(app_name: str = "playtrace") -> SparkSession:
    """Get or create the CLI's Spark session. Master, memory and directories come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=SESSION_SETTINGS)
        .getOrCreate()
    )


@cache
def _get_local_scratch_dir() -> TemporaryDirectory:
    return TemporaryDirectory(prefix="playtrace-", ignore_cleanup_errors=True)


def get_shared_folder(spark: SparkSession) -> Location:
    """Return this application's directory under ``spark.checkpoint.dir``, shared by all executors.

    The setting is required except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(folder or _get_local_scratch_dir().name)
    return Location(spark, sc.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, prefix: str) -> ScratchFolder:
    """Create an empty scratch directory under the shared directory."""
    return ScratchFolder(_scratch_scope.get() or get_shared_folder(spark), prefix)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete every scratch directory that this thread created inside the block.

    An operator's result may be backed by its intermediate tables. Write the result inside this
    block so that those tables are cleaned up afterwards.
    """
    folder = create_scratch_folder(spark, "scope")
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, folder: ScratchFolder | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, like ``checkpoint`` but with accurate size statistics.

    Use this for join keys that filter a large table: Spark broadcasts the keys if they are small
    enough, and shuffles the large table only if they are not.
    """
    folder = folder or create_scratch_folder(rows.sparkSession, "rows")
    rows.write.parquet(folder.path, "append")
    return folder.spark.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def materialized(
    rows: DataFrame, read_by: SparkSession | None = None
) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files on exit, so that recurring jobs do not leak storage.

    Adaptive execution is disabled in a stateful stream's session, so pass another session as
    ``read_by`` for its micro-batches.
    """
    folder = create_scratch_folder(read_by or rows.sparkSession, "rows")
    try:
        yield materialize(rows, folder)
    finally:
        folder.remove()


@contextmanager
def intermediate_tables() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a ``materialize`` function whose tables are all deleted on exit."""
    with ExitStack() as stack:
        yield lambda rows: stack.enter_context(materialized(rows))


def inline_if_small(rows: DataFrame, limit: int = 100_000) -> DataFrame:
    """Inline a DataFrame into the query plan if it has at most ``limit`` rows.

    Spark then knows its size when planning a join, and can broadcast it without shuffling the
    other side or eliminate the join if it is empty. Larger DataFrames are returned unchanged.
    """
    head = rows.limit(limit + 1).toArrow()
    if head.num_rows > limit:
        return rows
    if head.num_rows == 0:
        return create_empty_df(rows.sparkSession, rows.schema)
    return rows.sparkSession.createDataFrame(head, rows.schema)


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_concurrently[Result](
    spark: SparkSession, *jobs: Callable[[], Result]
) -> list[Result]:
    """Run independent jobs concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all jobs to finish before raising the first failure.
    """
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).limit(0)


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType
) -> DataFrame:
    """Create a small DataFrame, such as a job report, from literals so that reading it needs no Python worker."""
    if not rows:
        return create_empty_df(spark, schema)
    structs = [F.struct(*map(F.lit, row)).cast(schema) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*structs)))
