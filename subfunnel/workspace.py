"""Where jobs keep the tables they publish and the intermediates they materialise.

Published tables are catalog tables inside a database whose location lies in the
folder the cluster names in ``spark.checkpoint.dir``.  That folder is shared by
all executors, so a written table survives the loss of any executor, and
reading it back cuts the lineage of long plans.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session.

    Only a local session without a configured folder gets a fresh private one;
    on a cluster the setting must exist, because a machine-local folder would
    not be visible to the executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="subfunnel-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_database(spark: SparkSession, prefix: str = "subfunnel") -> str:
    """Create a fresh database located under the shared folder and return its name."""
    name = f"{prefix}_{uuid.uuid4().hex[:12]}"
    location = f"{shared_dir(spark)}/databases/{name}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{location}'")
    return name


def materialise(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` to the catalog table ``table`` and return a scan of it.

    Used where several later steps read one result: the result is computed
    once, stored on shared storage and the plans that read it start from the
    stored files instead of recomputing the lineage.
    """
    df.write.mode("overwrite").saveAsTable(table)
    return df.sparkSession.table(table)


def stream_checkpoint(spark: SparkSession, db: str, name: str) -> str:
    """Checkpoint folder of the stream ``name`` of database ``db``, on the shared folder."""
    return f"{shared_dir(spark)}/streams/{db}/{name}"
