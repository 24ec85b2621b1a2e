"""Session settings and shared working folders."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

# Bytes of stored input that one shuffle partition is sized for. Parquet expands two to
# four times when rows are shuffled, so this gives reducers of roughly 0.5-1 GB.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024

# Settings the jobs are tuned for; a cluster's own values for anything else are kept.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Merge small shuffle partitions up to the advisory size rather than keeping many
    # tiny ones for parallelism's sake.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "supplylens", master: str | None = None, **conf: str) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf`` overrides."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def input_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder``, from a listing that never reads file contents."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select("length")
    )
    total = listing.agg(F.sum("length")).first()[0]
    return int(total or 0)


def size_shuffle(spark: SparkSession, data_bytes: int, target_bytes: int = TARGET_PARTITION_BYTES) -> int:
    """Set the session's shuffle partition count for jobs reading ``data_bytes`` of input.

    Adaptive execution merges small shuffle partitions but never splits a large one outside
    skewed joins, so the starting count has to fit the largest shuffle: a full-record
    distinct of the stock table moves about as many bytes as it reads. The count is never
    below the cluster's default parallelism. Returns the count set.
    """
    wanted = -(-max(data_bytes, 0) // target_bytes)
    partitions = max(spark.sparkContext.defaultParallelism, wanted)
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    return partitions


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    A folder set with ``SparkContext.setCheckpointDir`` instead of the setting is used too.

    On a local session without that setting a fresh temporary folder is used instead,
    since there the local disk is the only storage every task sees.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    sc = spark.sparkContext
    if sc.master.startswith("local"):
        local = getattr(sc, "_supplylens_local_root", None)
        if local is None:
            local = tempfile.mkdtemp(prefix="supplylens-")
            sc._supplylens_local_root = local
        return local
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared working folder."""
    return f"{shared_root(spark)}/supplylens/{job}/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, job: str, source: str) -> str:
    """The fixed output folder of ``job`` for one input folder, reused (and replaced) by reruns."""
    digest = hashlib.sha1(source.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/supplylens/{job}/{digest}"


def ship_package(spark: SparkSession, package) -> None:
    """Make an imported package importable on the executors' Python workers.

    Zips the package folder once per session and adds it with ``addPyFile``, so code
    shipped to workers (Arrow-batched decoders, for instance) can import it even where
    the package is not installed on the cluster.
    """
    import importlib
    import os
    import zipfile

    module = importlib.import_module(package) if isinstance(package, str) else package
    name = module.__name__.split(".")[0]
    sc = spark.sparkContext
    shipped = getattr(sc, "_supplylens_shipped", set())
    if name in shipped:
        return
    root = os.path.dirname(importlib.import_module(name).__file__)
    archive = os.path.join(tempfile.mkdtemp(prefix="supplylens-ship-"), f"{name}.zip")
    with zipfile.ZipFile(archive, "w") as zf:
        for base, dirs, names in os.walk(root):
            dirs[:] = [d for d in dirs if d != "__pycache__"]
            for fname in names:
                if fname.endswith(".py"):
                    full = os.path.join(base, fname)
                    zf.write(full, os.path.join(name, os.path.relpath(full, root)))
    sc.addPyFile(archive)
    shipped.add(name)
    sc._supplylens_shipped = shipped
