"""Session settings the queries rely on for their meaning, and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings that change results, not just speed: every time is read and cut in UTC, and a
# payload with a repeated key parses with the last value winning, as JSON decoders usually do.
SEMANTIC_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings the queries depend on; safe to call any number of times."""
    for key, value in SEMANTIC_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_folder(spark: SparkSession) -> str:
    """The shared folder for intermediate results, from ``spark.checkpoint.dir``.

    On a cluster the setting is required: executors and driver must all see the folder. Only a
    session that runs in one local process (tests, a laptop) gets a scratch folder when it is unset.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not root:
            if sc.master != "local" and not sc.master.startswith("local["):
                raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
            root = tempfile.mkdtemp(prefix="poststream-checkpoints-")
        sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept under the shared checkpoint folder, without its lineage.

    Iterative jobs call this so that a lost executor costs at most the rounds since.
    """
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as a Parquet table under the shared checkpoint folder and read again.

    Like :func:`cut_lineage`, for wide or large intermediate tables: columnar, compressed, and
    read back with only the columns a later step needs.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
