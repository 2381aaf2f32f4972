"""Session settings and the shared work folder.

Jobs that write tables (bronze ingest, silver refresh, archive import) put
them under the folder the cluster names in ``spark.checkpoint.dir``, so that
every executor can reach it and lineage can be cut by reading a written table
back.  A local session without that setting gets a fresh temporary folder;
a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

# Settings a job relies on; builders of a session for this library apply them.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.json.enablePartialResults": "true",
    "spark.ui.enabled": "false",
    # Streaming deduplication keeps one digest per distinct record for good;
    # RocksDB holds that state on local disk instead of the executor heap.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", app_name: str = "motionlake", **conf) -> SparkSession:
    """A session with the settings the jobs assume; ``conf`` overrides them."""
    builder = SparkSession.builder.master(master).appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Read from ``spark.checkpoint.dir``.  Only a local-mode session may fall back
    to a new temporary folder, which is then recorded in the session.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"{CHECKPOINT_DIR_KEY} is not set; a cluster job needs a shared folder for its tables"
        )
    root = tempfile.mkdtemp(prefix="motionlake-")
    spark.conf.set(CHECKPOINT_DIR_KEY, root)
    spark.sparkContext.setCheckpointDir(root + "/rdd-checkpoints")
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder below the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
