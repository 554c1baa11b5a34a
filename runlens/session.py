"""Where jobs keep what they write.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``; lineage is cut by writing and re-reading there,
never by local checkpoints. Only a local-mode session without that setting
gets a fresh private folder, as in tests.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_SETTING = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{_SETTING} must name a folder shared by the cluster")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="runlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used: <root>/runlens/<job>/<utc time>-<random>."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{work_root(spark)}/runlens/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stable_output_dir(spark: SparkSession, job: str, source: str) -> str:
    """The fixed folder of a job over one source folder, which later runs replace or carry on."""
    return f"{work_root(spark)}/runlens/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
