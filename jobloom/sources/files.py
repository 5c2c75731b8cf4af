"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

import json
import uuid
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from typing import Any

from pyspark.sql import SparkSession

# Matches the entries that Spark's writers and Hadoop's committers create in an output folder.
_SPARK_OUTPUT_GLOB = "{part-*,.*.crc,_SUCCESS,_temporary,__magic*,year_month=*}"
_CHUNKS_PER_WRITE = 4096


@dataclass(frozen=True)
class FileBackedText:
    """A reference to the first ``size`` bytes of a file."""

    path: str
    size: int


class Location:
    """A file or folder, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self._system.isDirectory(self._path)

    def has_matches(self) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._system.globStatus(self._path))

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the total size in bytes of the file, the folder's contents, or all glob matches."""
        matches = self._system.globStatus(self._path) or []
        return sum(
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def names(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def starts_with(self, magic_bytes: bytes) -> bool:
        stream = self._system.open(self._path)
        try:
            return all(stream.read() == byte for byte in magic_bytes)
        finally:
            stream.close()

    def require_replaceable(self) -> None:
        """Raise if the path contains anything other than Spark output, so that a typo cannot wipe a folder."""
        if self.exists():
            spark_output_filter = getattr(self._jvm, "org.apache.hadoop.fs.GlobFilter")(
                _SPARK_OUTPUT_GLOB
            )
            if len(self._system.listStatus(self._path, spark_output_filter)) < len(
                self._system.listStatus(self._path)
            ):
                raise FileExistsError(
                    f"{self._path.toString()} holds something other than an earlier output"
                )

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def write_text(self, pieces: Iterable[str | FileBackedText] = ()) -> None:
        """Create or overwrite the file, creating parent folders. File-backed chunks are copied stream to stream."""
        stream = self._system.create(self._path, True)
        try:
            for is_file_backed, chunks in groupby(
                pieces, lambda chunk: isinstance(chunk, FileBackedText)
            ):
                if is_file_backed:
                    for chunk in chunks:
                        Location(self._spark, chunk.path)._copy_to(stream, chunk.size)
                else:
                    while batch := list(islice(chunks, _CHUNKS_PER_WRITE)):
                        stream.write("".join(batch).encode())
        finally:
            stream.close()

    def publish(self, pieces: Iterable[str | FileBackedText]) -> None:
        """Like ``write_text``, but write a hidden temporary file and rename it, so readers never see a partial file."""
        temp_file = Location(
            self._spark,
            f"{self.qualified().rpartition('/')[0]}/.draft-{uuid.uuid4().hex}",
        )
        try:
            temp_file.write_text(pieces)
            if self.is_folder():
                raise IsADirectoryError(self._path.toString())
            if not self._system.rename(temp_file._path, self._path):
                self._rename_over(temp_file)
        finally:
            self._system.delete(temp_file._path, False)

    def move_to(self, target: "Location") -> None:
        self._system.mkdirs(target._path.getParent())
        if not self._system.rename(self._path, target._path):
            raise OSError(
                f"could not move {self._path.toString()} to {target._path.toString()}"
            )

    def _copy_to(self, output_stream: Any, size: int) -> None:
        input_stream = self._system.open(self._path)
        try:
            getattr(self._jvm, "org.apache.commons.io.IOUtils").copyLarge(
                input_stream, output_stream, 0, size
            )
        finally:
            input_stream.close()

    def _rename_over(self, source: "Location") -> None:
        """Rename ``source`` to this path via ``FileContext``, which HDFS and object stores require to overwrite."""
        hadoop_fs = self._jvm.org.apache.hadoop.fs
        options = self._spark.sparkContext._gateway.new_array(
            hadoop_fs.Options.Rename, 1
        )
        options[0] = hadoop_fs.Options.Rename.OVERWRITE
        context = hadoop_fs.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(source._path, self._system.makeQualified(self._path), options)


class TemporaryFolder(Location):
    """A new, uniquely named folder that is deleted by ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent}/{prefix}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        if self.exists():
            raise FileExistsError(self.path)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)


@dataclass(frozen=True)
class JsonFragments:
    """A pre-serialized JSON array or object. ``parts`` yields its text, with the given separator between members."""

    brackets: str
    parts: Callable[[str], Iterable[str | FileBackedText]]


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Publish a single JSON file. Iterables in the document are streamed as arrays and never fully materialized."""
    Location(spark, path).publish(_iter_json_chunks(document, "\n"))


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read a small JSON document, or return an empty dict if the file does not exist."""
    file = Location(spark, path)
    return json.loads(file.read_text()) if file.exists() else {}


def _iter_json_chunks(
    value: Any, newline_indent: str
) -> Iterator[str | FileBackedText]:
    if isinstance(value, JsonFragments):
        yield f"{value.brackets[0]}{newline_indent}  "
        yield from value.parts(f",{newline_indent}  ")
        yield f"{newline_indent}{value.brackets[1]}"
        return
    if isinstance(value, str) or not isinstance(value, Iterable):
        yield json.dumps(value, ensure_ascii=False, allow_nan=False)
        return
    if isinstance(value, dict):
        brackets = "{}"
        members = (
            (f"{json.dumps(key, ensure_ascii=False)}: ", item)
            for key, item in value.items()
        )
    else:
        brackets = "[]"
        members = (("", item) for item in value)
    yield brackets[0]
    separator = ""
    for key_prefix, item in members:
        yield f"{separator}{newline_indent}  {key_prefix}"
        yield from _iter_json_chunks(item, f"{newline_indent}  ")
        separator = ","
    yield f"{newline_indent if separator else ''}{brackets[1]}"
