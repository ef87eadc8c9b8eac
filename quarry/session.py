"""Session helpers: building a session and locating the shared work folder."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str | None = None, app_name: str = "quarry", **conf: str) -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run time and splits
    skewed join partitions; the session time zone is pinned to UTC so that date and hour
    boundaries do not depend on the machine.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured(spark: SparkSession, name: str) -> str | None:
    return spark.conf.get(name, None) or spark.sparkContext.getConf().get(name, None)


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach: ``spark.checkpoint.dir``, else the SQL warehouse.

    Jobs write their outputs, quarantine tables and streaming checkpoints below it. On a cluster
    a warehouse on the local disk of one machine is refused, since other machines cannot read it.
    """
    sc = spark.sparkContext
    path = _configured(spark, "spark.checkpoint.dir") or sc.getCheckpointDir()
    if not path:
        path = _configured(spark, "spark.sql.warehouse.dir")
        if not path or (not sc.master.startswith("local") and _is_local(spark, path)):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return path.rstrip("/")


def _is_local(spark: SparkSession, path: str) -> bool:
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    return jvm.org.apache.hadoop.fs.Path(path).getFileSystem(conf).getUri().getScheme() == "file"


def work_dir(spark: SparkSession, job: str, *parts: str) -> str:
    """A job's folder below the shared folder: ``<shared>/quarry/<job>/<parts...>``."""
    return "/".join([shared_dir(spark), "quarry", job, *parts])


def input_tag(path: str) -> str:
    """A short stable tag for an input folder, so runs over different inputs never share state."""
    return hashlib.sha1(path.rstrip("/").encode("utf-8")).hexdigest()[:12]


def keep(df: DataFrame) -> DataFrame:
    """Store an intermediate result that several actions read, and cut its lineage.

    It is computed once and checkpointed in the shared folder, so a lost executor costs a read
    and no recomputation. Spark's context cleaner deletes the files once the frame is out of use
    when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on, as ``build_session`` sets it.
    """
    sc = df.sparkSession.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(f"{shared_dir(df.sparkSession)}/quarry/checkpoints")
    return df.checkpoint(eager=True)
