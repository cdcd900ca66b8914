"""File system helpers for any Hadoop-compatible storage that Spark can access."""

import re
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

COMPRESSION_SETTING = "spark.sql.parquet.compression.codec"


def join(base_path: str, *parts: str) -> str:
    """Append segments to a path or URI."""
    return "/".join([str(base_path).rstrip("/"), *parts])


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer using the session's codec if set, else zstd for smaller files."""
    codec = df.sparkSession.conf.get(COMPRESSION_SETTING, None) or "zstd"
    return df.write.format("parquet").option("compression", codec)


class Folder:
    """A directory on the Hadoop file system resolved from its path. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._as_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._text = path
        self._path = self._as_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system if there is no scheme."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths that match ``pattern`` in the directory."""
        statuses = self._files.globStatus(
            self._as_path(join(escape_glob(self._text), pattern))
        )
        return sorted(status.getPath().toString() for status in statuses or [])

    def files(self) -> list[str]:
        """List all files recursively, as sorted paths relative to the directory."""
        file_paths = []
        pending_dirs = [("", self._path)] if self.exists() else []
        while pending_dirs:
            prefix, directory = pending_dirs.pop()
            for status in self._files.listStatus(directory):
                relative_path = prefix + status.getPath().getName()
                if status.isDirectory():
                    pending_dirs.append((f"{relative_path}/", status.getPath()))
                else:
                    file_paths.append(relative_path)
        return sorted(file_paths)

    def write_text(self, name: str, text: str) -> None:
        """Write the small text file ``name`` to the directory. Fail if it already exists."""
        with closing(
            self._files.create(self._as_path(self._path, name), False)
        ) as output_stream:
            output_stream.write(text.encode())

    def read_text(self, name: str) -> str | None:
        """Return the contents of the small text file ``name``, or None if it does not exist."""
        path = self._as_path(self._path, name)
        if not self._files.exists(path):
            return None
        with closing(self._files.open(path)) as input_stream:
            return input_stream.readAllBytes().decode()

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def create_until_exit(self) -> None:
        """Create the directory, which must not exist, and delete it on application exit."""
        if self.exists():
            raise FileExistsError(self._text)
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    @contextmanager
    def created_for_now(self) -> Iterator[None]:
        """Create the directory, which must not exist, and delete it when the context exits."""
        self.create_until_exit()
        try:
            yield
        finally:
            self._files.delete(self._path, True)
