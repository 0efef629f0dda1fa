"""Files on a shared file system: existence checks, renames and small notes.

These helpers only touch file-system metadata (or write a few lines of
text) from the Spark driver; all row data is read and written by executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p))


def empty_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the files without content that match ``pattern``; Spark's readers pass over them."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or [] if s.isFile() and s.getLen() == 0)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, p = _fs(spark, src)
    if not fs.rename(p, spark.sparkContext._jvm.org.apache.hadoop.fs.Path(dst)):
        raise OSError(f"could not move {src} to {dst}")


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging output)."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def fingerprint(spark: SparkSession, path: str) -> str:
    """A short digest of a file or folder's listing (names, sizes, modification times)."""
    import hashlib
    fs, p = _fs(spark, path)
    entries = []
    for st in fs.listStatus(p):
        entries.append(f"{st.getPath().getName()}:{st.getLen()}:{st.getModificationTime()}")
    return hashlib.sha1("|".join(sorted(entries)).encode("utf-8")).hexdigest()[:16]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()


def read_timeline_csv(spark: SparkSession, pattern: str) -> DataFrame:
    """Per-run timeline CSV files (header ``start_time,end_time,label``) -> ordered phase rows.

    ``pattern`` matches one file per run inside a folder named by the run id
    (``.../<run_id>/timeline.csv``).  Each small file is read whole so its
    line order is kept; times are seconds and become rounded microseconds,
    an empty end stays null, labels are trimmed.
    """
    files = spark.read.text(pattern, wholetext=True) \
        .select(F.col("value"), F.col("_metadata.file_path").alias("_path"))
    lines = files.select(
        F.regexp_extract("_path", r"([^/]+)/[^/]+$", 1).alias("run_id"),
        F.posexplode(F.split(F.regexp_replace("value", "\r", ""), "\n")).alias("pos", "line"))
    data = lines.filter((F.col("pos") > 0) & (F.trim("line") != ""))
    parts = F.split("line", ",", 3)

    def micros(text):
        t = F.trim(text)
        return F.when(t != "", F.round(t.try_cast("decimal(38,9)") * 1_000_000).cast("long"))
    return data.select("run_id", F.col("pos").cast("int").alias("line_no"), micros(parts[0]).alias("start_us"),
                       micros(parts[1]).alias("end_us"), F.trim(parts[2]).alias("label"))
