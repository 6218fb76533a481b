"""Session helpers: where jobs keep derived tables, models and checkpoints."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

# Session settings the jobs are written for. AQE coalesces small shuffles and
# splits skewed partitions at run time; UTC keeps dates stable.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


_ROOT_KEY = "draftwise.sharedRoot"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for derived tables: the cluster's ``spark.checkpoint.dir``.

    On a cluster the folder must be set by the deployment, since it has to be
    visible to every executor. Without the setting, the session's RDD
    checkpoint folder is used, and only a local session gets a fresh folder of
    its own. The choice is pinned in the session conf, so every later call
    returns the same folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    pinned = spark.conf.get(_ROOT_KEY, None)
    if pinned:
        return pinned
    root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; set it to a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="draftwise-")
        sc.setCheckpointDir(root + "/rdd")
    root = root.rstrip("/")
    spark.conf.set(_ROOT_KEY, root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable target and return the root."""
    root = shared_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root + "/rdd")
    return root


# Part of every derived-state key; raise it when a change alters what stored
# models, search generations or stream commits contain, so no run resumes from
# state written by a different version of a job.
STATE_VERSION = "3"


def derived_path(spark: SparkSession, kind: str, *keys: str) -> str:
    """A stable folder under the shared root for one kind of derived output.

    The keys (for example the input folder) are hashed with the state version
    so that outputs of different inputs never collide and a rerun finds its
    earlier output.
    """
    digest = hashlib.sha1("\x1f".join((STATE_VERSION, *keys)).encode("utf-8")).hexdigest()[:16]
    return f"{shared_root(spark)}/draftwise/{kind}/{digest}"

