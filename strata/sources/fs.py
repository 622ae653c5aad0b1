"""Small file-system helpers over the Hadoop FileSystem API.

Going through Hadoop keeps the same code working on local disks, HDFS and
object stores: manifests and stored schemas are written where the data is.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    return spark._jvm.org.apache.hadoop.fs.Path(path)


def _fs(spark: SparkSession, path: str):
    conf = spark._jsc.hadoopConfiguration()
    return _path(spark, path).getFileSystem(conf)


def exists(spark: SparkSession, path: str) -> bool:
    return bool(_fs(spark, path).exists(_path(spark, path)))


def mkdirs(spark: SparkSession, path: str) -> None:
    _fs(spark, path).mkdirs(_path(spark, path))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path``; empty if it is missing."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def glob(spark: SparkSession, pattern: str) -> list[str]:
    fs = _fs(spark, pattern)
    found = fs.globStatus(_path(spark, pattern))
    if found is None:
        return []
    return [s.getPath().toString() for s in found]


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    fs = _fs(spark, path)
    out = fs.create(_path(spark, path), True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def delete_tree(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created (callers pass only their own scratch folders)."""
    fs = _fs(spark, path)
    p = _path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_text(spark: SparkSession, path: str) -> str:
    fs = _fs(spark, path)
    stream = fs.open(_path(spark, path))
    try:
        reader = spark._jvm.java.io.BufferedReader(
            spark._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a hidden name, then rename it into place.

    Readers either see the complete file or no file at all. The rename fails
    when the target already exists, which stops a second concurrent writer.
    """
    fs = _fs(spark, path)
    target = _path(spark, path)
    tmp = _path(spark, f"{target.getParent().toString()}/.{target.getName()}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(target):
        fs.delete(tmp, False)
        raise FileExistsError(path)
    if not fs.rename(tmp, target):
        fs.delete(tmp, False)
        raise OSError(f"could not commit {path}")
