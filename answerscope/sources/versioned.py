"""A keyed table on plain Parquet that streaming micro-batches can upsert exactly once.

Parquet cannot be overwritten while it is being read, and this library runs
without a transactional table format. Rows therefore lie in buckets by the
hash of their key, and each committed micro-batch writes the buckets it
touches anew into ``<path>/v=<batch id>``. Spark's ``_SUCCESS`` marker makes a
version visible, and readers take each bucket from the newest visible version
that has it. A batch that is replayed after a failure finds its version
already committed and changes nothing, which gives exactly-once results
together with the stream checkpoint.

With a catalog that supports ``MERGE INTO`` (Delta Lake, Iceberg) the same
upsert becomes one ``MERGE`` statement per batch; the merge rule stays the
one in :func:`merge_latest`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from answerscope.sources.tables import gathered

_PREFIX = "v="
_BUCKET = "__bucket"
BUCKETS = 64  # the same for the whole life of a table


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p, jvm


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Versions under ``path`` whose write committed (``_SUCCESS`` present)."""
    fs, p, jvm = _fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(_PREFIX):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                out.append(int(name[len(_PREFIX):]))
    return sorted(out)


def version_path(path: str, version: int) -> str:
    """Folder of one table version."""
    return f"{path.rstrip('/')}/{_PREFIX}{version:012d}"


def bucket_paths(spark: SparkSession, path: str) -> dict[int, str]:
    """The newest committed folder of each bucket."""
    fs, _, jvm = _fs(spark, path)
    newest = {}
    for version in committed_versions(spark, path):
        for status in fs.listStatus(jvm.org.apache.hadoop.fs.Path(version_path(path, version))):
            name = status.getPath().getName()
            if name.startswith(f"{_BUCKET}="):
                newest[int(name.partition("=")[2])] = status.getPath().toString()
    return newest


def read_latest(spark: SparkSession, path: str, schema: StructType, buckets: set[int] | None = None) -> DataFrame:
    """The newest committed rows, of all or of some ``buckets``; an empty frame of ``schema`` where there are none."""
    found = [p for k, p in bucket_paths(spark, path).items() if buckets is None or k in buckets]
    return spark.read.schema(schema).parquet(*found) if found else spark.createDataFrame([], schema)


def upsert(updates: DataFrame, path: str, version: int, keys: list[str], order: list[str] | None = None,
           base: DataFrame | None = None) -> bool:
    """Write the buckets that ``updates`` touches as ``version``, unless it already committed; True if written.

    With ``order``, the greatest row per key stays (:func:`merge_latest`);
    otherwise updates replace rows of the same key. ``updates`` holds at most
    one row per key. ``base`` is the content of a table without versions.
    """
    spark = updates.sparkSession
    versions = committed_versions(spark, path)
    if version in versions:
        return False
    bucket = F.pmod(F.xxhash64(*keys), F.lit(BUCKETS))
    if versions or base is None:
        touched = {r[0] for r in updates.select(bucket).distinct().collect()}  # at most BUCKETS numbers
        base = read_latest(spark, path, updates.schema, touched)
    merged = merge_latest(base, updates, keys, order) if order else replace_keys(base, updates, keys)
    gathered(merged.withColumn(_BUCKET, bucket), _BUCKET).write.mode("overwrite").partitionBy(_BUCKET).parquet(
        version_path(path, version))
    return True


def merge_latest(current: DataFrame, updates: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Per key keep the row with the greatest ``order`` tuple; nulls in ``order`` lose.

    Both inputs hold at most one row per key; the result is the table after
    the upsert. Applying the same updates twice gives the same table. Only
    keys present in ``updates`` can change: where their key set is small,
    Spark broadcasts it, and untouched rows pass through without a shuffle.
    """
    cols = current.columns
    touched_keys = updates.select(*keys).distinct()
    untouched = current.join(touched_keys, keys, "left_anti")
    touched = current.join(touched_keys, keys, "left_semi")
    both = touched.select(*cols, F.lit(0).alias("__side")).unionByName(
        updates.select(*cols, F.lit(1).alias("__side")))
    best = both.groupBy(*keys).agg(
        F.max_by(F.struct(*[c for c in cols if c not in keys]),
                 F.struct(F.struct(*[F.col(c) for c in order]), F.col("__side"))).alias("__row"))
    return untouched.select(*cols).unionByName(best.select(*keys, "__row.*").select(*cols))


def replace_keys(current: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace rows of ``current`` with the same key."""
    kept = current.join(updates.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(updates.select(*current.columns))


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    fs, p, jvm = _fs(spark, path)
    return fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"))


def exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists."""
    fs, p, _ = _fs(spark, path)
    return fs.exists(p)
