"""File utilities built on the Hadoop FileSystem API, so that they work on any path Spark can read."""

from uuid import uuid4

from pyspark.sql import SparkSession

# N-Quads text compresses more than 10x in Parquet, so keep row groups small enough to split a file across many tasks.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(8 * 1024 * 1024),
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's children, or an empty list if the folder does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    children = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    # Fetch the listing as a single string to avoid several JVM round trips per name.
    listing = (
        getattr(spark._jvm, "scala.Predef").genericWrapArray(children).mkString("\n")
    )
    return sorted(child.rpartition("/")[2] for child in listing.split("\n") if child)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or folder exists."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def to_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of an existing file or folder."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    return fs.resolvePath(hadoop_path).toUri().toASCIIString()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    fs, source_path = _resolve_path(spark, source)
    target_path = _resolve_path(spark, target)[1]
    if fs.exists(target_path):
        raise FileExistsError(target)
    if not fs.rename(source_path, target_path):
        raise OSError(f"could not rename {source} to {target}")
    # If another process created the target concurrently, Hadoop will have moved the source inside it.
    if exists(spark, f"{target}/{source_path.getName()}"):
        raise FileExistsError(target)


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory."""
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        raise FileNotFoundError(path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The file must not already exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


class TransientFolder:
    """A uniquely named temporary folder under `parent`, deleted on release or application exit."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/{uuid4().hex}"
        self._system, self._location = _resolve_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def release(self) -> None:
        """Delete the folder immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
