"""File utilities for any file system accessible to the Spark session."""

from uuid import uuid4

from pyspark import RDD
from pyspark.sql import SparkSession


class SharedPath:
    """A path on a Hadoop file system: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = str(location)
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a file atomically by writing to a hidden temporary file and renaming it."""
        parent_dir = self.location.rpartition("/")[0]
        temp_path = SharedPath(self._spark, f"{parent_dir}/.{uuid4().hex}")._path
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.location)


class ScratchFolder(SharedPath):
    """A uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str, label: str):
        super().__init__(spark, f"{parent_dir}/{label}-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def discard(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def delete_checkpoint(spark: SparkSession, rdd: RDD) -> None:
    """Delete the checkpoint directory of one of this application's RDDs, if it was checkpointed."""
    if location := rdd.getCheckpointFile():
        checkpoint_dir = SharedPath(spark, location)
        checkpoint_dir._files.delete(checkpoint_dir._path, True)
