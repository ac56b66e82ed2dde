"""Session-level helpers: the shared work folder and bounded broadcasts."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Written tables that cut lineage, streaming state and job outputs all go
    under it, so they survive the loss of any executor. A local-mode session
    without the setting (all executors share one machine) gets a fresh
    folder of its own; any other session must set it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        import tempfile

        base = tempfile.mkdtemp(prefix="covercast-")
        spark.sparkContext.setCheckpointDir(base)
        base = spark.sparkContext.getCheckpointDir()
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint folder at the shared folder if unset."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark))


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return the stored table.

    As ``checkpointed``, but later steps read only the columns they need, and
    Spark knows the table's size when it chooses a join."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def side_by_side(*steps: Callable, at_once: int | None = None) -> list:
    """Results of independent steps, each a function without arguments that runs Spark jobs,
    all together or ``at_once`` of them at a time.

    Fitting trees takes many short jobs, one after another. Steps that run
    together use the cores which each of them leaves idle."""
    inherit = inheritable_thread_target(SparkSession.active())
    with ThreadPoolExecutor(at_once or len(steps)) as pool:
        running = [pool.submit(inherit(step)) for step in steps]
        return [one.result() for one in running]


_SHIPPED: set[str] = set()
_SHIPPING = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by executor-side Python (pandas UDFs).

    Writes the package as a zip to the shared folder, whatever store that is
    in, and adds it with ``addPyFile``, once per application.
    """
    with _SHIPPING:
        _ship(spark)


def _ship(spark: SparkSession) -> None:
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    root = os.path.dirname(os.path.abspath(__file__))
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, names in os.walk(root):
            for name in names:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(root)))
    target = sc._jvm.org.apache.hadoop.fs.Path(f"{new_run_dir(spark, 'pyfiles')}/covercast.zip")
    out = target.getFileSystem(sc._jsc.hadoopConfiguration()).create(target)
    out.write(bytearray(content.getvalue()))
    out.close()
    sc.addPyFile(target.toString())
    _SHIPPED.add(sc.applicationId)
