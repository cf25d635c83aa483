"""Where jobs keep the tables, checkpoints and progress logs they write.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``, so every executor can reach the files and a lost
executor's work can be redone from them. The setting is read from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, as a Hadoop file-system URI."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        if not root:
            raise ValueError(
                "spark.checkpoint.dir is not set: name a folder on a file system "
                "every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/loglens/{purpose}-{uuid.uuid4().hex}"


def join_path(base: str, *parts: str) -> str:
    """Join path segments with '/', as Hadoop paths and URIs expect."""
    return "/".join([base.rstrip("/"), *(p.strip("/") for p in parts)])
