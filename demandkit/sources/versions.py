"""Outputs that are replaced as a whole: each run writes a folder of its own, then readers switch to it.

A target folder holds one folder for each run and ``current.json``, a small file that names the one
in use. The file is replaced in one step, so nobody reads half an output, and a run that fails leaves
the earlier output in place. Folders of earlier runs stay for readers that still use them; they
can be removed once no job reads them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CURRENT = "current.json"


def _file(spark: SparkSession, path: str):
    """Hadoop's handle of a path and the file system that holds it."""
    context = spark.sparkContext
    handle = context._jvm.org.apache.hadoop.fs.Path(path)
    return handle, handle.getFileSystem(context._jsc.hadoopConfiguration())


def read_note(spark: SparkSession, path: str) -> dict | None:
    """The JSON object in a small file, or None where there is no such file."""
    handle, files = _file(spark, path)
    if not files.exists(handle):
        return None
    stream = files.open(handle)
    try:
        return json.loads(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def replace_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON file; readers see the old one or the new one, never a part."""
    context = spark.sparkContext
    hadoop = context._jvm.org.apache.hadoop.fs
    handle, files = _file(spark, path)
    draft = hadoop.Path(f"{path}.{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    try:
        stream.write(bytearray(json.dumps(note).encode()))
    finally:
        stream.close()
    overwrite = context._gateway.new_array(hadoop.Options.Rename, 1)
    overwrite[0] = hadoop.Options.Rename.OVERWRITE
    hadoop.FileContext.getFileContext(files.getUri(), context._jsc.hadoopConfiguration()).rename(draft, handle, overwrite)


def first_line(spark: SparkSession, path: str) -> str:
    """The first line of a text file, without reading the rest; empty for an empty file."""
    context = spark.sparkContext
    handle, files = _file(spark, path)
    stream = files.open(handle)
    codec = context._jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(context._jsc.hadoopConfiguration()).getCodec(handle)
    try:
        text = stream if codec is None else codec.createInputStream(stream)
        java = context._jvm.java.io
        return java.BufferedReader(java.InputStreamReader(text, "UTF-8")).readLine() or ""
    finally:
        stream.close()


def input_files(spark: SparkSession, *paths: str) -> DataFrame:
    """(path, modificationTime, length) of each file under ``paths``; contents are not read."""
    return spark.read.format("binaryFile").load(list(paths)).select("path", "modificationTime", "length")


def fingerprint(spark: SparkSession, *paths: str) -> tuple[int, int]:
    """Changes when a file under ``paths`` is added, removed or replaced."""
    row = input_files(spark, *paths).agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
    return row[0], row[1]


def new_version(target: str) -> str:
    """An unused folder under ``target`` for one run."""
    return f"{target.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"


def make_current(spark: SparkSession, target: str, folder: str) -> str:
    """Switch readers of ``target`` to ``folder``, which :func:`new_version` gave."""
    replace_note(spark, f"{target.rstrip('/')}/{CURRENT}", {"folder": folder.rsplit("/", 1)[1]})
    return folder


def current_version(spark: SparkSession, target: str) -> str:
    """The folder that holds the output of ``target``: the current run's, or ``target`` itself
    where the output was written there directly."""
    note = read_note(spark, f"{target.rstrip('/')}/{CURRENT}")
    return f"{target.rstrip('/')}/{note['folder']}" if note else target


def replace_table(df: DataFrame, target: str) -> DataFrame:
    """Store ``df`` as the current version of the Parquet table ``target`` and read it back."""
    folder = new_version(target)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(make_current(df.sparkSession, target, folder))
