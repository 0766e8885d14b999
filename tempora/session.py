"""Session-level helpers: where jobs keep their tables and checkpoints.

Jobs that persist tables, quarantines or streaming checkpoints place them
under the shared folder the cluster names in ``spark.checkpoint.dir``.  A
job never chooses a machine-local temporary folder on its own.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

RUNS_FOLDER = "tempora-runs"


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; an error if none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for job tables"
        )
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never shared with another run."""
    return f"{shared_root(spark)}/{RUNS_FOLDER}/{job}-{uuid.uuid4().hex[:12]}"


SPREAD = "_spread"


def spread_groups(df, keys):
    """Hash-partition rows by a hash of ``keys`` into at least the cluster's parallelism.

    Per-group model fits cost CPU per series, not per byte; adaptive
    execution would coalesce a small input into a few tasks and fit every
    series in sequence.  An explicit partition count is kept as given.  The
    partitioning column ``_spread`` is a function of the keys, so grouping by
    ``(*keys, "_spread")`` forms the same groups and reuses this partitioning;
    an input already partitioned by the keys does not make it redundant.
    """
    from pyspark.sql import functions as F

    spark = df.sparkSession
    n = max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions")))
    return df.withColumn(SPREAD, F.xxhash64(*keys)).repartition(n, SPREAD)


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (as ``--py-files`` would).

    Grouped Pandas UDFs run functions of this package in worker processes;
    when the package was not installed on the executors, a zip of it is
    written once per session under the shared folder and added to the
    workers' path.
    """
    # Spark already runs one task per core; a multi-threaded BLAS inside every
    # Python worker would oversubscribe the cores.  Workers of UDFs created
    # from here on get one BLAS thread each (unless the cluster sets it).
    for var in ("OPENBLAS_NUM_THREADS", "OMP_NUM_THREADS", "MKL_NUM_THREADS"):
        spark.sparkContext.environment.setdefault(var, "1")
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    import io
    import os
    import zipfile

    import tempora

    pkg_dir = os.path.dirname(os.path.abspath(tempora.__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    target = f"{shared_root(spark)}/{RUNS_FOLDER}/package-{uuid.uuid4().hex[:12]}/tempora.zip"
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(target)
    out = path.getFileSystem(conf).create(path)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    spark.sparkContext.addPyFile(target)
    _shipped.add(app)
