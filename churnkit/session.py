"""Session-level helpers: the shared work folder and reliable lineage cuts."""

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from ``spark.checkpoint.dir``.

    Jobs write intermediate tables and outputs below it, so every executor
    sees them and they outlive lost executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; set it to a folder every executor "
            "can reach before running churnkit jobs")
    return root


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "churnkit", purpose, uuid.uuid4().hex)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to the checkpoint folder and cut its lineage.

    Used where a result must stay identical on recomputation (positions drawn
    from a sort, a seeded split) even if executors are lost afterwards.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def load_in_new_session(path: str, spark: SparkSession):
    """A saved ``PipelineModel`` loaded by a session of its own, and that session.

    Loading uses the active session, which becomes the new one for that time.
    """
    from pyspark.ml import PipelineModel

    session = spark.newSession()
    session.createDataFrame([(1,)], "one int")  # makes this session the active one
    try:
        return PipelineModel.load(path), session
    finally:
        spark.createDataFrame([(1,)], "one int")


_SHIPPED = set()

_ARROW_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SPARK_DEFAULT, _SMALL_BATCH = "67108864b", "8m"


def bound_python_batches(spark: SparkSession) -> None:
    """Send rows to Python workers in batches of 8 MB, unless the session asks for
    another size. A batch is held several times over, by the JVM and by Python."""
    if spark.conf.get(_ARROW_BYTES) == _SPARK_DEFAULT:
        spark.conf.set(_ARROW_BYTES, _SMALL_BATCH)


def write_bytes(spark: SparkSession, uri: str, data: bytes) -> None:
    """Write ``data`` to ``uri`` through Hadoop's FileSystem (any scheme)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(uri)
    fs = path.getFileSystem(conf)
    out = fs.create(path, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def ensure_package_on_workers(spark: SparkSession) -> None:
    """Make ``churnkit`` importable in Python workers, once per application.

    The package is zipped into the shared work folder and added with
    ``addPyFile``, so executors on other machines load the same code as the
    driver. Called before any stage that runs Python on the executors.
    """
    import io
    import zipfile

    bound_python_batches(spark)
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(pkg_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    arc = os.path.join("churnkit", os.path.relpath(full, pkg_dir))
                    zf.write(full, arc)
    archive = new_work_dir(spark, "pyfiles") + "/churnkit.zip"
    write_bytes(spark, archive, buf.getvalue())
    sc.addPyFile(archive)
    _SHIPPED.add(app)
