"""Where jobs keep the tables and stream checkpoints they write.

Written tables cut lineage (a lost executor re-reads files instead of recomputing a
model fit) and stream checkpoints must outlive any one executor, so both live in the
shared folder the cluster names in ``spark.checkpoint.dir``. Only a local session
without that setting gets a private folder of its own.
"""

from __future__ import annotations

import logging
import tempfile
import uuid

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Private folders of local sessions that name no shared folder, one per context.
_local_roots: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, read from the session."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getConf().get(CHECKPOINT_CONF, None)
    if not root:
        master = spark.sparkContext.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; jobs on a cluster need a shared folder"
            )
        app = spark.sparkContext.applicationId
        if app not in _local_roots:
            _local_roots[app] = tempfile.mkdtemp(prefix="pricetide-")
            _log.warning("%s unset on a local session; using %s", CHECKPOINT_CONF, _local_roots[app])
        root = _local_roots[app]
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else ever writes there."""
    return f"{shared_root(spark)}/pricetide/{job}/{uuid.uuid4().hex}"
