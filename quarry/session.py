"""Spark session and shared-folder helpers."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "quarry", extra: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at
    run time, and splits skewed join partitions; the session time zone is
    pinned so that zone-less timestamps never shift.
    """
    builder = (
        SparkSession.builder.master(master).appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Target about 128 MB per post-shuffle partition and per file split:
        # large enough to amortize task start-up, small enough to sort and
        # aggregate in executor memory without heavy spilling.
        .config("spark.sql.adaptive.advisoryPartitionSizeInBytes", "128m")
        .config("spark.sql.files.maxPartitionBytes", "128m")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate tables and stream state.

    It is the session's checkpoint folder (``spark.checkpoint.dir`` or the
    one given to ``SparkContext.setCheckpointDir``).  A session in local mode
    without one gets a fresh folder under the system temporary folder, since
    there every task runs on this machine.  On a cluster there is no such
    fallback: a machine-local folder would lose state with the executor that
    wrote it.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root and sc.master.startswith("local"):
        import tempfile

        root = tempfile.mkdtemp(prefix="quarry-")
    if not root:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as checkpoint folder only when the session has none."""
    current = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir()


def job_folder(spark: SparkSession, job: str, *key_parts: object) -> str:
    """A stable folder under the shared root for one job and its inputs.

    The same job over the same inputs maps to the same folder, also in another
    session with the same checkpoint folder, which is what lets a rerun resume
    from the work already committed there.
    """
    digest = hashlib.sha1("|".join(str(p) for p in key_parts).encode()).hexdigest()[:16]
    # Spark adds a folder of its own for each session to the checkpoint folder it is given.
    return f"{shared_root(spark).rpartition('/')[0]}/quarry/{job}/{digest}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop so any file system works."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return os.path.join(data_dir, f"{name}.parquet")


def input_signature(spark: SparkSession, path: str) -> str:
    """Length and modification time of every file under ``path``.

    Part of a job folder's key, so that a changed input never resumes from
    work done on the old one.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = fs.listFiles(hpath, True)
    parts = []
    while files.hasNext():
        st = files.next()
        parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return ";".join(sorted(parts))


def checkpointed(df):
    """Materialize ``df`` in the shared checkpoint folder and cut its lineage.

    The rows are persisted first: writing a reliable checkpoint otherwise
    recomputes the whole plan a second time.
    """
    from pyspark import StorageLevel

    shared_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def stored(df: DataFrame) -> DataFrame:
    """As :func:`checkpointed`, in a Parquet table: compressed, and each reader takes only the columns it needs."""
    path = f"{shared_root(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
