"""Helpers for Hadoop-compatible file systems and the shared scratch space."""

import atexit
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Force the ``_SUCCESS`` marker that ``is_complete`` checks, regardless of cluster configuration.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": True}

_SCRATCH_SETTING = "spark.checkpoint.dir"


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether the path is an existing file rather than a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.isFile(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether the folder has a ``_SUCCESS`` marker, which Spark writes last."""
    return exists(spark, f"{folder}/_SUCCESS")


def list_entries(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted entry names matching a glob, or an empty list if the folder is missing."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return sorted(
        status.getPath().getName() for status in fs.globStatus(hadoop_path) or ()
    )


def count_entries(spark: SparkSession, folder: str, pattern: str = "*") -> int:
    """Count the names that ``list_entries`` would return, without fetching each from the JVM."""
    fs, hadoop_path = _get_filesystem_and_path(spark, f"{folder}/{pattern}")
    return len(fs.globStatus(hadoop_path) or ())


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, folder: str) -> None:
    """Create the folder and its parents if they do not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(
        spark, f"{path}.{uuid.uuid4().hex}.unfinished"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"another writer has made {path}")


def read_text(spark: SparkSession, path: str) -> str:
    """Read the contents of a small UTF-8 file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def contains(spark: SparkSession, folder: str, path: str) -> bool:
    """Return whether ``path`` is ``folder`` or one of its descendants."""
    folder_uri, path_uri = (
        fs.makeQualified(hadoop_path).toString().rstrip("/") + "/"
        for fs, hadoop_path in (
            _get_filesystem_and_path(spark, folder),
            _get_filesystem_and_path(spark, path),
        )
    )
    return path_uri.startswith(folder_uri)


def get_scratch_root(spark: SparkSession) -> str:
    """Return the folder for intermediate results, which is shared by all executors.

    On a cluster, it must be set in ``spark.checkpoint.dir``. A local session without that setting
    falls back to a temporary folder that is deleted when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_SCRATCH_SETTING, None)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(configured_dir or _get_local_scratch_dir(sc.master))
    return configured_dir or sc.getCheckpointDir()


def resolve_output_folder(spark: SparkSession, output: str | None, name: str) -> str:
    """Return ``output`` if given, otherwise a unique path in the scratch space."""
    return output or f"{get_scratch_root(spark)}/{name}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to the scratch space so it survives executor loss."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def stage_as_parquet(rows: DataFrame, name: str, **options: str | int) -> DataFrame:
    """Like ``checkpoint``, but as Parquet, which is smaller at scale and allows column pruning."""
    spark = rows.sparkSession
    folder = resolve_output_folder(spark, None, name)
    rows.write.options(**options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _get_local_scratch_dir(master: str) -> str:
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"set {_SCRATCH_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="loanlens-")
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    return folder


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
