"""Reading and writing tables.

Inputs are read with declared schemas so that a drifting writer is caught at
the reader. Outputs are written in one of two ways:

- whole (overwrite), for job outputs that are recomputed on every run;
- as numbered versions: a version is a folder `v=<n>` that counts only once
  Spark's committer has written its `_SUCCESS` marker, so a reader never sees
  half a version and a replayed write of the same version number is harmless.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.sources.schemas import RAW_SCHEMAS

OUTPUT_ROOT_CONF = "reelrank.output.dir"
PART = "part"  # partition column of tables laid out by key


# Tables that arrive in pieces: every file named <name>*.<fmt> belongs to them.
APPENDED_TABLES = ("rating_log",)


def read_table(spark: SparkSession, data_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Typed scan of one stored table `<data_dir>/<name>.<fmt>` (or its pieces, for appended tables)."""
    reader = spark.read.format(fmt)
    if name in RAW_SCHEMAS:
        reader = reader.schema(RAW_SCHEMAS[name])
    pattern = f"{name}*.{fmt}" if name in APPENDED_TABLES else f"{name}.{fmt}"
    return reader.load(_join(data_dir, pattern))


def output_root(spark: SparkSession) -> str:
    """Folder that holds published tables.

    `reelrank.output.dir` when set, else a `reelrank` folder inside the
    shared folder named by `spark.checkpoint.dir`.
    """
    root = spark.conf.get(OUTPUT_ROOT_CONF, None)
    if root:
        return root
    ckpt = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not ckpt:
        raise RuntimeError(
            f"set {OUTPUT_ROOT_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return _join(ckpt, "reelrank")


def table_path(spark: SparkSession, *parts: str) -> str:
    return _join(output_root(spark), *parts)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace a whole table."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


# Options under which text comes back from CSV unchanged: quotes are doubled, white space and line
# breaks stay, and a quoted empty text differs from null.
_CSV = {"header": True, "escape": '"', "quote": '"', "multiLine": True, "lineSep": "\n", "nullValue": "", "emptyValue": '""',
        "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
_EMPTY = "\x1c"  # stands for a quoted empty text while reading, which Spark would take for null
EXPORT_FORMATS = {"json": {}, "csv": _CSV, "parquet": {}, "orc": {}}


def export_table(df: DataFrame, path: str, fmt: str) -> DataFrame:
    """Replace an export of whole rows in JSON lines, CSV, Parquet or ORC; returns it read back with the same types and values.

    The one text that CSV cannot keep is a lone file separator (U+001C), which comes back empty.
    """
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unknown format {fmt!r}; choose one of {', '.join(EXPORT_FORMATS)}")
    options = EXPORT_FORMATS[fmt]
    df.write.mode("overwrite").options(**options).format(fmt).save(path)
    reader = df.sparkSession.read.schema(df.schema).format(fmt)
    if fmt != "csv":
        return reader.load(path)
    back = reader.options(**options | {"emptyValue": _EMPTY}).load(path)
    texts = {c for c, kind in df.dtypes if kind == "string"}
    return back.select([F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)).alias(c) if c in texts else c for c in back.columns])


def publish(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a table whole and return it read back, so callers do not recompute its lineage."""
    write_table(df, path, partition_by)
    return df.sparkSession.read.parquet(path)


def write_by_key(df: DataFrame, path: str, key: str, within: Sequence[str] = (), parts: int = 64) -> DataFrame:
    """Replace a table whose rows lie in partitions by `within` and a hash of `key`; returns it read back."""
    _dealt(df, key, within, parts).write.mode("overwrite").partitionBy(*within, PART).parquet(path)
    return df.sparkSession.read.parquet(path).select(df.columns)


def replace_by_key(rows: DataFrame, path: str, key: str, within: Sequence[str] = (), parts: int = 64) -> None:
    """Put `rows` in place of all stored rows with the same `within` and `key`.

    Only partitions that hold such keys are read and written. `parts` must be that of
    `write_by_key`. Running it again with the same rows changes nothing.
    """
    columns = [*within, PART]
    fresh = materialize(_dealt(rows, key, within, parts))
    touched = [tuple(r) for r in fresh.select(columns).distinct().collect()]  # partitions, not rows
    if not touched:
        return
    chosen = functools.reduce(Column.__or__, [
        functools.reduce(Column.__and__, [F.col(c) == F.lit(v) for c, v in zip(columns, values)]) for values in touched])
    stored = rows.sparkSession.read.parquet(path).where(chosen).select(fresh.columns)
    kept = stored.join(fresh.select(*within, key).distinct(), [*within, key], "left_anti").select(fresh.columns)
    # The new content is saved before Spark removes the files it is read from.
    new = materialize(kept.unionByName(fresh)).repartition(*columns)
    new.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*columns).parquet(path)


def _dealt(df: DataFrame, key: str, within: Sequence[str], parts: int) -> DataFrame:
    return df.withColumn(PART, F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")).repartition(*within, PART)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a write to the folder has completed."""
    fs, hpath = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(hpath)


def list_versions(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the complete versions of a versioned table, ascending."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    found = []
    for status in fs.listStatus(hpath):
        m = re.fullmatch(r"v=(\d+)", status.getPath().getName())
        if m and fs.exists(spark._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_version(spark: SparkSession, path: str, below: int | None = None) -> int | None:
    versions = [v for v in list_versions(spark, path) if below is None or v < below]
    return versions[-1] if versions else None


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.parquet(_join(path, f"v={version}"))


def write_version(df: DataFrame, path: str, version: int) -> DataFrame:
    """Write version `version` of a table and return it read back.

    Spark's committer writes `_SUCCESS` last, which is what publishes it.
    """
    target = _join(path, f"v={version}")
    write_table(df, target)
    return df.sparkSession.read.parquet(target)


def _join(base: str, *parts: str) -> str:
    out = base.rstrip("/")
    for p in parts:
        out = out + "/" + p.strip("/")
    if re.match(r"^[A-Za-z][A-Za-z0-9+.-]*:", out) or out.startswith("/"):
        return out
    return os.path.abspath(out)


def materialize(df: DataFrame) -> DataFrame:
    """Compute an intermediate used several times once, into the shared checkpoint folder.

    This cuts the lineage: later uses read the saved rows, and a lost
    executor does not force the upstream work to run again.
    """
    return df.checkpoint(eager=True)


class RecentVersions:
    """Writer of a versioned table that keeps two of the versions it wrote itself, the newest ones.

    The older of the two is what a micro-batch reads when it runs again. Versions of
    other runs stay. A reader that needs a version for longer copies it.
    """

    def __init__(self, path: str):
        self.path = path
        self._own: list[int] = []

    def write(self, df: DataFrame, version: int) -> DataFrame:
        written = write_version(df, self.path, version)
        self._own = [v for v in self._own if v != version] + [version]
        while len(self._own) > 2:
            fs, hpath = _fs(df.sparkSession, _join(self.path, f"v={self._own.pop(0)}"))
            fs.delete(hpath, True)
        return written
