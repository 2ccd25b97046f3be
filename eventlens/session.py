"""Session helpers.

Operators never change session settings; they only read them.  `build_session`
is a convenience for scripts that own their session, and `shared_path` names
folders for intermediate tables, stream checkpoints and sink output under the
cluster's shared checkpoint folder (`spark.checkpoint.dir`), so that nothing is
written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app_name: str = "eventlens", master: str | None = None, **conf: str) -> SparkSession:
    """Return a session with adaptive execution on and the UTC clock.

    Extra keyword arguments become configuration entries; use dots replaced by
    double underscores (``spark__sql__shuffle__partitions="400"``).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update({k.replace("__", "."): v for k, v in conf.items()})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Raises when the setting is missing: a job that has to materialise data must
    not fall back to a folder only one machine can see.
    """
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def shared_path(spark: SparkSession, *parts: str, unique: bool = False) -> str:
    """A path below the shared folder; ``unique`` appends a fresh run id."""
    pieces = [shared_root(spark), "eventlens", *parts]
    if unique:
        pieces.append(uuid.uuid4().hex[:12])
    return "/".join(pieces)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def table_pattern(data_dir: str, name: str) -> str:
    """The path from which a stream reads the Parquet table ``name``.

    A stream takes a plain path only for a folder of files; a pattern also
    matches a table that is a single file.
    """
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def cut_lineage(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and continue from it.

    Used by jobs that pass over an intermediate result several times (model
    fits, scaling statistics, rank-based quantiles): later passes and any
    recomputation after a lost executor read these files instead of
    replaying the plan.  Unlike an RDD checkpoint, the plan runs only once.
    """
    path = shared_path(df.sparkSession, "stages", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
