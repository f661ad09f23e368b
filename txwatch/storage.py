"""Where jobs keep their outputs, checkpoints and lineage cuts.

Everything goes under the shared folder the cluster names in
`spark.checkpoint.dir`, never under a machine-local temporary folder, so
that outputs and checkpoints survive the loss of any executor or the driver
host. Each run takes a fresh sub-folder so runs never overwrite each other.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


# Tables of ids and amounts take about half the room that they do with Spark's default.
COMPRESSION = "zstd"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session.

    A session with a `local` master runs in one process, so a fresh temporary
    folder serves when none is set; on a cluster a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage); "
                "jobs keep their outputs and checkpoints there"
            )
        root = tempfile.mkdtemp(prefix="txwatch-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def ensure_context_checkpoint_dir(spark: SparkSession) -> str:
    """Point SparkContext checkpoints (DataFrame.checkpoint) at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{root}/rdd")
    return root


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of `job` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/txwatch/{job}/{uuid.uuid4().hex}"


@contextmanager
def plain_times(spark: SparkSession) -> Iterator[None]:
    """Parquet files written in this block hold times as 8-byte numbers, not as the older 12-byte INT96.

    These are written and read a good deal faster, which counts in tables whose rows are mostly times.
    """
    name = "spark.sql.parquet.outputTimestampType"
    before = spark.conf.get(name)
    spark.conf.set(name, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write `df` once to a fresh folder of the shared checkpoint folder and read it back.

    Later steps read this copy instead of computing the table again; it also
    cuts the lineage, so a lost executor costs a re-read and nothing more.
    """
    path = f"{new_run_dir(df.sparkSession, name)}/{name}"
    with plain_times(df.sparkSession):
        df.write.option("compression", COMPRESSION).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
