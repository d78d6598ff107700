"""Session helpers: a local builder for tests and tools, and the shared work folder.

Jobs never invent machine-local scratch space. Intermediate tables and
round-trip outputs go under the folder the cluster names in
``spark.checkpoint.dir``; only when the session has none (a laptop or a
test) is one derived from the session's warehouse folder.
"""

from __future__ import annotations

import os
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def local_session(cores: int = 8, app: str = "loomtext", extra: dict | None = None) -> SparkSession:
    """A local session with the settings the library assumes (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). When
    neither is set, a folder under the warehouse is registered as the
    checkpoint folder so that ``DataFrame.checkpoint()`` works too.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    ctx_dir = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if ctx_dir:
        return ctx_dir
    if conf_dir:
        sc.setCheckpointDir(conf_dir)
        return conf_dir
    warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
    if warehouse.startswith("file:"):
        warehouse = warehouse[len("file:"):]
    root = os.path.join(warehouse, "_loomtext_checkpoints")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def work_path(spark: SparkSession, label: str) -> str:
    """A fresh folder name under the shared checkpoint root for one job run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read again: computed once, and safe when executors are lost."""
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``loomtext`` importable by Python workers (once per application).

    The package is zipped into the shared work folder and registered with
    ``addPyFile``, the same mechanism as ``spark-submit --py-files``.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    _SHIPPED.add(app)
    package_dir = os.path.dirname(os.path.abspath(__file__))
    root = checkpoint_root(spark)
    local_root = root[len("file:"):] if root.startswith("file:") else root
    if "://" in local_root:
        import tempfile
        local_root = tempfile.mkdtemp(prefix="loomtext-pyfiles-")
    os.makedirs(local_root, exist_ok=True)
    target = os.path.join(local_root, f"loomtext-{app}-{uuid.uuid4().hex[:8]}.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        base = os.path.dirname(package_dir)
        for folder, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, base))
    sc.addPyFile(target)


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Tables whose rows carry long texts and whose jobs do regex-heavy per-row
# work straight after the scan. Reviews are left out: every review job
# regroups by review_id first, and that shuffle already spreads the rows.
TEXT_TABLES = {"documents", "pages", "wiki_dump", "ner_sentences", "parallel_pairs", "qa_items", "wtext_rows"}


def spread(df):
    """Round-robin a scan that has fewer splits than the cluster has task slots.

    A file written as one row group is one split, so one task would do all
    the per-row text work. The check reads only the planned split count; on
    large inputs, which have many splits already, nothing changes.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def read_table(spark: SparkSession, root: str, name: str):
    ship_package(spark)
    df = spark.read.parquet(table_path(root, name))
    return spread(df) if name in TEXT_TABLES else df
