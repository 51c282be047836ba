"""Small file-system helpers on Hadoop's FileSystem API.

They work for every scheme the cluster is configured for (HDFS, object
stores, local files) and only handle metadata and single lines.
"""

from __future__ import annotations

from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str, options: Mapping[str, str] | None = None):
    """File system and path; ``options`` are Hadoop settings for this use only."""
    hadoop, conf = spark.sparkContext._jvm.org.apache.hadoop, spark.sparkContext._jsc.hadoopConfiguration()
    hpath = hadoop.fs.Path(path)
    if not options:
        return hpath.getFileSystem(conf), hpath
    conf = hadoop.conf.Configuration(conf)
    for key, value in options.items():
        conf.set(key, value)
    return hadoop.fs.FileSystem.newInstance(hpath.toUri(), conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_files(spark: SparkSession, root: str, suffix: str, options: Mapping[str, str] | None = None) -> list[str]:
    """All files under ``root`` (recursively) whose name ends with ``suffix``.

    Hidden names (starting with ``_`` or ``.``) are skipped, as Spark's
    readers skip them.  Returned as URIs, the way ``_metadata.file_path``
    spells them.
    """
    fs, hpath = _fs_and_path(spark, root, options)
    out = []
    if not fs.exists(hpath):
        return out
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        status = it.next()
        p = status.getPath()
        name = p.getName()
        rel = str(p.toUri().getPath())[len(str(hpath.toUri().getPath())):]
        if any(part.startswith(("_", ".")) for part in rel.split("/") if part):
            continue
        if name.endswith(suffix):
            out.append(str(p.toUri().toString()))
    return sorted(out)


def list_folders(spark: SparkSession, root: str) -> list[str]:
    """Folders right under ``root``, as URIs."""
    fs, hpath = _fs_and_path(spark, root)
    return sorted(str(s.getPath().toUri().toString()) for s in fs.listStatus(hpath) if s.isDirectory()) if fs.exists(hpath) else []


def move(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder; missing parents of ``to`` are created."""
    fs, hpath = _fs_and_path(spark, path)
    _, hto = _fs_and_path(spark, to)
    fs.mkdirs(hto.getParent())
    if not fs.rename(hpath, hto):
        raise OSError(f"{path} could not be moved to {to}")


def write_line(spark: SparkSession, path: str, line: str) -> None:
    """Create a file of one line, which appears under its name only when it is complete."""
    fs, hpath = _fs_and_path(spark, path)
    unfinished = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(hpath.getParent(), f"_{hpath.getName()}")
    stream = fs.create(unfinished, True)
    try:
        stream.write(f"{line}\n".encode())
    finally:
        stream.close()
    if not fs.rename(unfinished, hpath):
        raise FileExistsError(path)


def first_line(spark: SparkSession, path: str, options: Mapping[str, str] | None = None) -> str | None:
    """First line of a (possibly compressed) text file, decoded as UTF-8."""
    jvm = spark.sparkContext._jvm
    fs, hpath = _fs_and_path(spark, unquote(path), options)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf).getCodec(hpath)
    raw = fs.open(hpath)
    stream = codec.createInputStream(raw) if codec is not None else raw
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    try:
        line = reader.readLine()
    finally:
        reader.close()
    if line is not None and line.startswith("\ufeff"):
        line = line[1:]
    return line
