"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(conf), hadoop_path


def _without_checksums(fs):
    """Bypass local checksum sidecar files, which an interrupted write could leave out of sync."""
    return fs.getRawFileSystem() if fs.getScheme() == "file" else fs


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a regular file."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size of a file or folder in bytes, or 0 if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified (absolute, with a scheme), as a catalog requires."""
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def reads_from(table: DataFrame, folder: str) -> bool:
    """Return whether ``table`` reads from ``folder``, checking only its first input file."""
    spark = table.sparkSession
    uris = table._jdf.inputFiles()
    if len(uris) == 0:
        return False
    first_file = spark._jvm.org.apache.hadoop.fs.Path(spark._jvm.java.net.URI(uris[0]))
    return qualify_path(spark, first_file.toString()).startswith(
        f"{qualify_path(spark, folder)}/"
    )


def create_temp_folder(spark: SparkSession, path: str) -> Callable[[], None]:
    """Create a new folder that is deleted on exit, and return a callback to delete it earlier."""
    fs, hadoop_path = _resolve_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)

    def cleanup() -> None:
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    return cleanup


def move_contents(spark: SparkSession, source: str, target: str) -> None:
    """Move the data files and partition folders from ``source`` into the ``target`` folder."""
    fs, source_path = _resolve_path(spark, source)
    path_cls = spark._jvm.org.apache.hadoop.fs.Path
    for entry in (status.getPath() for status in fs.listStatus(source_path)):
        name = entry.getName()
        if not name.startswith(("_", ".")) and not fs.rename(
            entry, path_cls(target, name)
        ):
            raise OSError(f"{name} couldn't be moved from {source} to {target}.")


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write ``note`` as a small JSON metadata file, overwriting any existing file."""
    fs, hadoop_path = _resolve_path(spark, path)
    stream = _without_checksums(fs).create(hadoop_path, True)
    try:
        stream.write(json.dumps(note).encode())
    finally:
        stream.close()


def read_note(spark: SparkSession, path: str) -> dict:
    """Read a JSON metadata file written by :func:`write_note`.

    Return an empty dict if the file is missing or was only partially written.
    """
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return {}
    stream = _without_checksums(fs).open(hadoop_path)
    try:
        return json.loads(bytes(stream.readAllBytes()))
    except json.JSONDecodeError:
        return {}
    finally:
        stream.close()
