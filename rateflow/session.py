"""Session-level helpers: where durable intermediate tables live.

Intermediate tables (splits, fitted models, stream progress) are written under
the shared folder named by ``spark.checkpoint.dir``, so a lost executor never
loses them and lineage stays short. On a cluster that setting must point at
shared storage; only a local session without it gets a fresh private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"

# Private folders chosen for local sessions that name no checkpoint folder, per application.
_LOCAL_ROOTS: dict[str, str] = {}


def _context(spark: SparkSession):
    """The SparkContext, or None for a session that has none (a remote client)."""
    try:
        return spark.sparkContext
    except Exception:
        return None


def work_root(spark: SparkSession) -> str:
    """Shared folder for this library's intermediate tables."""
    sc = _context(spark)
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root and sc is not None:
        root = sc.getConf().get(CHECKPOINT_KEY, None)
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        master = (sc.master if sc is not None else "") or ""
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is unset; point it at a folder every executor can reach"
            )
        # The setting is static once the session runs, so the choice is remembered here.
        app = sc.applicationId if sc is not None else "local"
        if app not in _LOCAL_ROOTS:
            _LOCAL_ROOTS[app] = tempfile.mkdtemp(prefix="rateflow-")
        root = _LOCAL_ROOTS[app]
    if sc is not None and sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the work root (never reused between runs)."""
    return f"{work_root(spark)}/rateflow/{name}-{uuid.uuid4().hex[:12]}"


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` stored as ``name.parquet`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"
