"""Direct file I/O from tasks, for file names or formats that Spark's writers cannot produce."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem


class TaskFileSystem:
    """PyArrow-based access to files under a qualified path on a shared mount, HDFS, S3, GCS or Azure."""

    def __init__(self, root: str):
        self._uri = quote(root.replace("s3a://", "s3://", 1), safe="/:@")
        self._connection: tuple[FileSystem, str] | None = None

    def exists(self, name: str) -> bool:
        """Return whether the file ``name`` exists."""
        fs, path = self._resolve(name)
        return fs.get_file_info(path).is_file

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        fs, path = self._resolve(name)
        return fs.open_input_file(path)

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield a stream to a hidden temporary file and rename it to ``name`` on success. Safe for task retries."""
        fs, path = self._resolve(name)
        folder = path.rpartition("/")[0]
        temp_path = f"{folder}/_draft_{uuid.uuid4().hex}"
        fs.create_dir(folder)
        with fs.open_output_stream(temp_path) as stream:
            yield stream
        fs.move(temp_path, path)

    def _resolve(self, name: str) -> tuple[FileSystem, str]:
        self._connection = self._connection or FileSystem.from_uri(self._uri)
        fs, root = self._connection
        return fs, f"{root}/{name}"
