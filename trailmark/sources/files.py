"""File system helpers built on the Hadoop FileSystem API, so they work with any path Spark supports."""

import uuid
from collections.abc import Iterator

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamReader

# On ``file:`` paths Hadoop writes a checksum file for every data file, which nearly doubles the time of a
# write to many partitions. Parquet has its own checksums. Other URI schemes are unaffected.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def create_writer(df: DataFrame, file_format: str = "parquet") -> DataFrameWriter:
    """Create a DataFrameWriter with the library's common write options."""
    writer = df.write.format(file_format).options(**_NO_CHECKSUM_OPTIONS)
    return writer.option("compression", "zstd") if file_format == "parquet" else writer


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a recursive file stream reader. Each trigger reads all new files, or the oldest ``max_files``.

    ``maxFileAge`` is raised because by default Spark skips files modified over a week before the newest one.
    """
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge="365000d")
    return reader.option("maxFilesPerTrigger", max_files) if max_files else reader


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, as Spark reports it."""
        return self._system.makeQualified(self._path).toString()

    def glob(self, pattern: str) -> Iterator[str]:
        """Yield the paths matching the glob pattern, relative to this directory."""
        depth = pattern.count("/") + 1
        for status in self._system.globStatus(self._to_path(self._path, pattern)) or []:
            yield "/".join(status.getPath().toString().split("/")[-depth:])

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the whole file into a string. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write the text to a new file. Fails if the file already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def claim(self) -> bool:
        """Create an empty marker file. Return False if it already exists."""
        return self._system.createNewFile(self._path)

    def set_modified(self, mtime_ms: int) -> None:
        self._system.setTimes(self._path, mtime_ms, -1)
        if self._system.getFileStatus(self._path).getModificationTime() != mtime_ms:
            raise OSError(
                f"the file system cannot set the modification time of {self.path}"
            )


class ManagedFolder(Location):
    """A directory with a unique generated name. The library only ever renames or deletes these directories."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}")

    def publish_as(self, path: str) -> None:
        """Publish the directory with a single rename to ``path``, which must not already exist."""
        target = self._to_path(path)
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"could not publish {self.path} as {path}")
        self.path, self._path = path, target

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        """Create the directory and register it for deletion on application exit."""
        self.make_folder()
        self._system.deleteOnExit(self._path)
