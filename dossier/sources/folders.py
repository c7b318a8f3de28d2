"""Basic file operations on any Hadoop-compatible file system."""

import uuid
from urllib.parse import unquote

from pyarrow import fs
from pyspark.sql import SparkSession

# Maps PyArrow S3 options to the corresponding Hadoop S3A config key suffixes.
_S3_SETTINGS = {
    "access_key": "access.key",
    "secret_key": "secret.key",
    "session_token": "session.token",
    "role_arn": "assumed.role.arn",
    "endpoint_override": "endpoint",
    "region": "endpoint.region",
}


class Folder:
    """Hadoop file system wrapper rooted at ``location``. Methods accept relative or fully qualified paths."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._new_path(str(location))
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(path)
        self._made_here: set[str] = set()

    def _path(self, path: str):
        return self._new_path(self._root, path) if path else self._root

    def location(self, path: str = "") -> str:
        """Return the fully qualified path for use with Spark readers and writers."""
        return self._path(path).toString()

    def for_arrow(self, path: str = "") -> tuple[fs.FileSystem, str]:
        """Return the PyArrow file system and path of an existing directory. Both can be serialized to executors."""
        uri = self._files.resolvePath(self._path(path)).toUri().toASCIIString()
        return get_arrow_filesystem(uri, self._files.getConf())

    def exists(self, path: str = "") -> bool:
        """Return whether a file or directory exists at the path."""
        return self._files.exists(self._path(path))

    def is_file(self, path: str = "") -> bool:
        """Return whether the path is a regular file."""
        return self._files.isFile(self._path(path))

    def size(self, path: str = "") -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path(path)).getLength()

    def matching(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        ]

    def create(self, path: str = "") -> None:
        """Create a directory and any missing parents."""
        self._files.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, path: str, content: str | bytes) -> None:
        """Write a small file atomically via a rename. Raise FileExistsError instead of overwriting."""
        target_path = self._path(path)
        temp_path = self._new_path(
            target_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            self._files.delete(temp_path, False)
            raise FileExistsError(target_path.toString())

    def fresh(self, prefix: str) -> str:
        """Generate and track a unique subdirectory path to write to."""
        location = self.location(f"{prefix}-{uuid.uuid4().hex}")
        self._made_here.add(location)
        return location

    def discard(self, location: str) -> None:
        """Delete a directory only if it is at or under a path generated by ``fresh`` on this instance."""
        if any(is_within_folder(location, owned_dir) for owned_dir in self._made_here):
            self._files.delete(self._path(location), True)


def is_within_folder(location: str, base_dir: str) -> bool:
    """Return whether a fully qualified path is ``base_dir`` or one of its descendants."""
    return f"{location}/".startswith(f"{base_dir}/")


def get_arrow_filesystem(uri: str, hadoop_conf) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Hadoop URI, using the session's S3 endpoint and credentials."""
    scheme, _, path = uri.partition("://")
    if scheme not in ("s3", "s3a"):
        return fs.FileSystem.from_uri(uri)
    prefixes = "fs.s3a.", f"fs.s3a.bucket.{path.partition('/')[0]}."
    conf_keys = (
        (option, prefix + suffix)
        for prefix in prefixes
        for option, suffix in _S3_SETTINGS.items()
    )
    conf_values = ((option, hadoop_conf.get(key)) for option, key in conf_keys)
    return fs.S3FileSystem(
        **{option: value for option, value in conf_values if value}
    ), unquote(path)
