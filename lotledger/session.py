"""Session helpers: the shared work folder and a session suited to these jobs."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    It is the folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).  Writing intermediate results there,
    rather than to a machine-local folder, keeps them readable after an
    executor is lost.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir()
    if not d:
        d = sc.getConf().get("spark.checkpoint.dir", None)
    if not d:
        raise RuntimeError("no shared folder: set spark.checkpoint.dir for this session")
    return d.rstrip("/")


#: Session setting by which a query removes its shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Tables written within leave no shuffle files behind.

    Otherwise those stay on the executors' disks until the driver happens to collect
    its garbage, so a job of several steps holds the shuffles of all of them.
    """
    before = spark.conf.get(FREE_SHUFFLES, None)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FREE_SHUFFLES)
        else:
            spark.conf.set(FREE_SHUFFLES, before)


def has_shared_dir(spark: SparkSession) -> bool:
    """Whether the session names a shared folder (see :func:`shared_work_dir`)."""
    sc = spark.sparkContext
    return bool(sc.getCheckpointDir() or sc.getConf().get("spark.checkpoint.dir", None))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` inside the shared work folder."""
    return f"{shared_work_dir(spark)}/lotledger/{job}/run-{uuid.uuid4().hex[:12]}"


def checkpoint_table(df, spark: SparkSession | None = None):
    """Cut lineage by a reliable checkpoint into the shared folder."""
    spark = spark or df.sparkSession
    shared_work_dir(spark)
    return df.checkpoint(eager=True)


def stored_table(df, job: str):
    """``df`` written to a fresh folder for ``job`` and read back, with the size of its files as its size.

    A checkpoint keeps the size that Spark estimated for the plan behind it. In a
    loop of joins those estimates multiply until planning takes longer than the
    joins, so loops store their tables instead.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Remove checkpoint files once the checkpointed data is no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(master: str | None = None, app: str = "lotledger", **conf) -> SparkSession:
    """A session with adaptive execution and skew-join handling on."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        b = b.config(k, v)
    return b.getOrCreate()
