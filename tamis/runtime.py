"""Session-level helpers: the shared checkpoint folder, scratch output paths and size-checked joins."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A side is broadcast only when its row count is known and its rows, by their columns' types, take at most this much.
BROADCAST_MAX_BYTES = 64 << 20
_BYTES_PER_STRING = 64


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Uses the folder already set on the context or named by ``spark.checkpoint.dir``. Only a local
    session without one gets a fresh folder of its own; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tamis-checkpoint-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint folder for a job's own output."""
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def broadcast_rows(columns: int, strings: int = 0, max_bytes: int = BROADCAST_MAX_BYTES) -> int:
    """How many rows of ``columns`` columns, ``strings`` of them text, may be broadcast."""
    return max_bytes // (8 * columns + _BYTES_PER_STRING * strings)


def join_sized(big: DataFrame, small: DataFrame, on, how: str, small_rows: int | None,
               max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Join ``small`` to ``big``; broadcast it only when its row count is known to be small.

    ``small_rows`` is a proven upper bound of the small side's rows (None when unknown). Beyond the
    bound the join is a shuffle join, where adaptive execution splits skewed keys.
    """
    strings = sum(t == "string" for _, t in small.dtypes)
    if small_rows is not None and small_rows <= broadcast_rows(len(small.columns), strings, max_bytes):
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder, cutting its lineage."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)

