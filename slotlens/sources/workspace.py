"""Where jobs write their tables: a folder every executor can reach.

The cluster names that folder in `spark.checkpoint.dir`. A session without the
setting uses its SQL warehouse folder, which is shared as well. Nothing is ever
written to a machine-local temporary folder, which other executors could not
see and which would not survive the loss of this machine.

Named outputs lie in a stable place below that folder, so a rerun, in this
session or a later one, replaces the earlier copy.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder under which all jobs write, the same for every session with the same settings.

    Also makes sure that the session can write checkpoints. Spark keeps these
    in a subfolder of its own for each session; the folder returned is the one
    above it.
    """
    configured = (spark.conf.get("spark.checkpoint.dir", None)
                  or spark.conf.get("spark.sql.warehouse.dir"))
    try:
        context = spark.sparkContext
    except Exception:  # a Spark Connect client has no SparkContext
        return configured.rstrip("/")
    if not context.getCheckpointDir():
        context.setCheckpointDir(configured)
    return context.getCheckpointDir().rstrip("/").rsplit("/", 1)[0]


def output_folder(spark: SparkSession, name: str, fresh: bool = False) -> str:
    """`<shared folder>/slotlens/<name>`, or a new run folder beneath it when `fresh`."""
    base = f"{shared_folder(spark)}/slotlens/{name}"
    return f"{base}/run-{uuid.uuid4().hex[:12]}" if fresh else base
