"""Session helpers: a shared scratch area and file-system access.

Jobs that write intermediate tables put them under the checkpoint folder the
cluster names in ``spark.checkpoint.dir``, which is shared storage on a real
cluster. Only when it is unset (a local session) is a private temporary
folder created and registered as the checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, set to a fresh local folder only when unset."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        # Core settings cannot change at run time; registering the folder on
        # the SparkContext is what checkpoint() uses.
        root = tempfile.mkdtemp(prefix="unfurl-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def exact_names(spark: SparkSession) -> SparkSession:
    """A session with the same settings that tells column and field names apart by case.

    JSON keys such as ``Nm`` and ``nm`` are different keys. Only such a session
    can write and read tables that hold both, so documents are read through it;
    the given session keeps its settings.
    """
    if spark.conf.get("spark.sql.caseSensitive") == "true":
        return spark
    exact = _copied(spark)
    exact.conf.set("spark.sql.caseSensitive", "true")
    return exact


def _copied(spark: SparkSession) -> SparkSession:
    copy = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            copy.conf.set(key, value)
    return copy


def small_batches(spark: SparkSession) -> SparkSession:
    """A session with the same settings that hands Python workers a few MB at a time.

    For payloads that each hold many records: their texts are many times larger, and
    a worker holds those of a whole batch.
    """
    small = _copied(spark)
    small.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
    return small


def in_small_batches(df: DataFrame) -> DataFrame:
    """The same rows in a session of ``small_batches``, for steps that hand whole texts to Python."""
    small, name = small_batches(df.sparkSession), f"rows_{uuid.uuid4().hex}"
    df.createGlobalTempView(name)
    try:
        return small.table(f"{small.conf.get('spark.sql.globalTempDatabase')}.{name}")
    finally:
        small.catalog.dropGlobalTempView(name)


def few_tasks(spark: SparkSession, partitions: int | None = None) -> SparkSession:
    """A session with the same settings that lists folders in about as many tasks as there are cores.

    By default each folder takes a task of its own, which costs far more than listing it.
    ``partitions``, if given, is the most that a shuffle makes.
    """
    few = _copied(spark)
    few.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(2 * spark.sparkContext.defaultParallelism))
    if partitions:
        few.conf.set("spark.sql.shuffle.partitions", str(min(partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))))
    return few


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for one run's files."""
    return f"{checkpoint_root(spark)}/unfurl/{name}-{uuid.uuid4().hex[:12]}"


def discard_scratch(spark: SparkSession, path: str) -> None:
    """Remove what the caller itself wrote to a new ``scratch_path``."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside a folder (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def qualified(spark: SparkSession, path: str) -> str:
    """Fully qualified form of a path (scheme and authority), without a trailing slash."""
    fs, p = _fs(spark, path)
    return str(fs.makeQualified(p)).rstrip("/")


def is_within(spark: SparkSession, inner: str, outer: str) -> bool:
    """True when ``inner`` equals ``outer`` or lies inside it."""
    a, b = qualified(spark, inner), qualified(spark, outer)
    return a == b or a.startswith(b + "/")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one new file through the Hadoop file system that owns ``path``."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(data))
    finally:
        out.close()
