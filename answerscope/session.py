"""Session settings and the shared work folder.

Jobs that must cut lineage or keep streaming state write into the folder the
cluster names in ``spark.checkpoint.dir``. That folder must be on shared
storage (HDFS, S3, ...), so the library reads it from the session; only a
``local[...]`` session, which is a single machine, gets a private folder when
it names none.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

# Settings every job relies on; applied only where the session leaves them unset.
DEFAULT_CONF = {
    # The web UI is off unless a caller asks for it in ``conf``.
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "answerscope", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library defaults.

    Explicit ``conf`` entries win over the defaults; settings already present
    in the environment (``spark-submit --conf``) are left untouched.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    SparkContext._ensure_initialized()  # lets SparkConf see what spark-submit was given
    given = SparkConf()
    merged = {key: value for key, value in DEFAULT_CONF.items() if not given.contains(key)}
    merged.update(conf or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when a cluster session names none: state and checkpoints on a
    machine-local folder would not survive the loss of that machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jsc = spark.sparkContext._jsc
        opt = jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else None
    if not root and spark.sparkContext.master.startswith("local"):
        # A local-mode session is one machine: a private temporary folder is
        # as shared as storage gets there. Cluster sessions must name one.
        root = tempfile.mkdtemp(prefix="answerscope-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        opt = jsc.sc().getCheckpointDir()
        root = opt.get() if opt.isDefined() else root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage "
            "(for example hdfs:///tmp/answerscope) before running this job"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``SparkContext.checkpoint`` use ``spark.checkpoint.dir``."""
    root = checkpoint_root(spark)
    jsc = spark.sparkContext._jsc
    if not jsc.sc().getCheckpointDir().isDefined():
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/answerscope/{job}/{uuid.uuid4().hex}"
