"""Session settings the jobs rely on, and where jobs keep their working files."""

import tempfile
import uuid

from pyspark.sql import SparkSession

# JSON objects with repeated keys are parsed with the last occurrence winning,
# as the event producers' JSON libraries do.
_REQUIRED_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the SQL settings the contract checks depend on. Idempotent."""
    for k, v in _REQUIRED_CONF.items():
        if spark.conf.get(k, None) != v:
            spark.conf.set(k, v)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (it is where jobs keep checkpoints and the
    tables they write for themselves). Only a local session without it gets a
    fresh folder under the machine's temporary directory.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if d:
        return d.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
    d = tempfile.mkdtemp(prefix="featureline-")
    spark.sparkContext.setCheckpointDir(d)
    return d


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unique to this call, under the shared folder. Writers create it."""
    base = shared_dir(spark)
    return f"{base}/featureline/{name}-{uuid.uuid4().hex[:12]}"
