"""Single-file I/O on executors, for cases that Spark's built-in readers and writers do not support."""

import posixpath
from collections.abc import Iterator
from urllib.parse import quote, unquote, urlsplit

from pyarrow.fs import FileInfo, FileSelector, FileSystem

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3"}


class ExecutorFileSystem:
    """Access files by percent-encoded URI on mounted directories, HDFS and Arrow-supported object stores."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[FileSystem, str]] = {}

    def entries(self, dir_uri: str) -> Iterator[tuple[str, FileInfo]]:
        """List the URI and metadata of each direct child of a directory, including hidden entries."""
        fs, path = self._locate(dir_uri)
        return (
            (f"{dir_uri}/{quote(entry.base_name)}", entry)
            for entry in fs.get_file_info(FileSelector(path))
        )

    def read(self, uri: str) -> bytes:
        fs, path = self._locate(uri)
        with fs.open_input_file(path) as file:
            return file.read()

    def write(self, uri: str, content: bytes) -> None:
        """Write a whole file. A retried task overwrites the same file."""
        fs, path = self._locate(uri)
        fs.create_dir(posixpath.dirname(path))
        with fs.open_output_stream(path, compression=None) as file:
            file.write(content)

    def _locate(self, uri: str) -> tuple[FileSystem, str]:
        parsed_uri = urlsplit(uri)
        root_uri = f"{_ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)}://{parsed_uri.netloc}/"
        if root_uri not in self._roots:
            self._roots[root_uri] = FileSystem.from_uri(root_uri)
        fs, root_path = self._roots[root_uri]
        return fs, root_path.rstrip("/") + unquote(parsed_uri.path)
