"""A folder of named, versioned Parquet tables: the layers of the warehouse.

Each table is a directory holding numbered versions (``v000001``, ...). A
full overwrite writes the next version and readers switch to it once the
write has committed (``_SUCCESS`` present), so a job may rebuild a table from
its own current version without copying it first, and a failed write leaves
the previous version in place. Appends add files to the current version.

A table that batches are merged into is cut into buckets by a hash of its key.
A merge reads and rewrites only the buckets that hold keys of the batch, as a
version of its own (``v000002-merge``); of every bucket, the latest version
counts. A merge therefore costs what its buckets hold, not what the table holds.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoline.operators.relational import upsert_by_key

#: Buckets of tables that batches are merged into. More make small batches
#: cheaper and files smaller; a table keeps the number it was written with.
BUCKETS = 32

#: Rows in smaller files than this, in bytes, are shuffled into one file per
#: bucket when they are rewritten, so files stay few however many merges come.
SMALL_FILE = 100_000

#: Takes a third less room than Parquet's usual codec.
COMPRESSION = "zstd"

_CONCURRENT_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_VERSION = re.compile(r"v(\d+)(-merge)?")
_BUCKET = re.compile(r"(__bucket_of_(\d+))=\d+")


class Version(NamedTuple):
    """A committed version; a merge holds only the buckets that it rewrote."""

    number: int
    merge: bool
    folder: str


def _bucket(key: str, count: int) -> Column:
    return F.pmod(F.hash(key), F.lit(count))


def _together(rows: DataFrame, key: str, count: int) -> DataFrame:
    """The same rows, those of a bucket in as few partitions as their size asks for."""
    return rows.withColumn("__bucket", _bucket(key, count)).hint("rebalance", "__bucket").drop("__bucket")


class TableStore:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = BUCKETS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.buckets = buckets
        self._made: set[str] = set()

    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()), p

    def _folders_in(self, path: str) -> list[str]:
        """Names of the folders in a folder; none if it doesn't exist."""
        fs, p = self._fs(path)
        return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()] if fs.exists(p) else []

    def versions(self, name: str) -> list[Version]:
        """Committed versions of a table, oldest first."""
        out = []
        for leaf in self._folders_in(f"{self.root}/{name}"):
            match = _VERSION.fullmatch(leaf)
            folder = f"{self.root}/{name}/{leaf}"
            if match:
                fs, success = self._fs(f"{folder}/_SUCCESS")
                if fs.exists(success):
                    out.append(Version(int(match[1]), bool(match[2]), folder))
        return sorted(out)

    def _current(self, name: str) -> dict[str, str]:
        """Where the table's rows lie now: one folder per bucket, or one for all under an empty name."""
        versions = self.versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        full = max(i for i, v in enumerate(versions) if not v.merge)
        found: dict[str, str] = {}
        for version in versions[full:]:
            found |= {b: f"{version.folder}/{b}" for b in self._folders_in(version.folder) if _BUCKET.fullmatch(b)}
        return found or {"": versions[full].folder}

    def exists(self, name: str) -> bool:
        return bool(self.versions(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(*self._current(name).values())

    def _write(self, name: str, df: DataFrame, key: str | None, count: int, merge: bool = False, gather: bool = True) -> None:
        """Write a version; with a key, every task deals its rows into the buckets' files.

        A task keeps one file open per bucket, so whole rows needn't be sorted
        for it. They are shuffled only to ``gather`` those of a bucket.
        """
        versions = self.versions(name)
        target = f"{self.root}/{name}/v{(versions[-1].number if versions else 0) + 1:06d}{'-merge' if merge else ''}"
        self._made.add(target)
        if key is None:
            df.write.mode("overwrite").parquet(target, compression=COMPRESSION)
            return
        dealt = _together(df, key, count) if gather else df
        column = f"__bucket_of_{count}"
        writers = self.spark.conf.get(_CONCURRENT_WRITERS)
        self.spark.conf.set(_CONCURRENT_WRITERS, count)
        try:
            dealt.withColumn(column, _bucket(key, count)).write.mode("overwrite").partitionBy(column).parquet(
                target, compression=COMPRESSION)
        finally:
            self.spark.conf.set(_CONCURRENT_WRITERS, writers)
        if not self._folders_in(target):
            # Without rows there are no buckets; an empty file keeps the columns.
            df.limit(0).write.mode("overwrite").parquet(target)

    def _reads_more_than(self, df: DataFrame, size: int) -> bool:
        """Whether the files behind ``df`` hold more bytes than ``size``."""
        for file in df.inputFiles():
            fs, p = self._fs(unquote(file))
            size -= fs.getFileStatus(p).getLen()
            if size < 0:
                return True
        return False

    def _in_small_files(self, folders: Sequence[str]) -> bool:
        """Whether the folders' files are small on average, or there are none."""
        size = files = 0
        for folder in folders:
            fs, p = self._fs(folder)
            summary = fs.getContentSummary(p)
            size, files = size + summary.getLength(), files + summary.getFileCount()
        return size <= files * SMALL_FILE

    def overwrite(self, name: str, df: DataFrame, key: str | None = None) -> DataFrame:
        """Replace the table's rows and schema with a new version; returns it.

        Give the ``key`` of a table that batches will be merged into.
        """
        self._write(name, df, key, self.buckets, gather=key is not None and not self._reads_more_than(df, self.buckets * SMALL_FILE))
        return self.read(name)

    def merge(self, name: str, changes: DataFrame, key: str) -> DataFrame:
        """Replace the rows whose key occurs in ``changes`` and insert new keys; returns the table.

        ``changes`` is a stored table with one row per key and no null key.
        Only the buckets of its keys are read and rewritten. Unless they lie
        in small files, only the changes are shuffled. A table without buckets
        is rewritten into some once. Merging the same rows again changes
        nothing, so a merge that failed is simply repeated.
        """
        if not self.exists(name):
            return self.overwrite(name, changes, key)
        current = self._current(name)
        layout = _BUCKET.fullmatch(next(iter(current)))
        count, held = self.buckets, list(current.values())
        if layout:
            count = int(layout[2])
            touched = [f"{layout[1]}={r[0]}" for r in changes.select(_bucket(key, count)).distinct().collect()]
            if not touched:
                return self.read(name)
            held = [current[b] for b in touched if b in current]
        gather = self._in_small_files(held)
        rows = changes if gather else _together(changes, key, count)
        if held:
            rows = upsert_by_key(self.spark.read.parquet(*held), rows, key)
        self._write(name, rows, key, count, merge=bool(layout), gather=gather)
        return self.read(name)

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Add rows to the current version, creating the table when absent.

        Tables with buckets take new rows by ``merge``.
        """
        if not self.exists(name):
            return self.overwrite(name, df)
        df.write.mode("append").parquet(self._current(name)[""], compression=COMPRESSION)
        return self.read(name)

    def insert_new_keys(self, name: str, candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Append the candidate rows whose key the table lacks.

        The first run writes every candidate. Null keys never equal a stored
        key, so they are appended as new, the way ``NOT IN`` over hashed keys
        treats them. Rerunning with the same candidates adds nothing.

        The stored keys are first reduced to those among the candidates' keys
        (a semi join whose small side Spark can broadcast), so a refresh with
        few candidates scans the stored key column without shuffling it.
        """
        if not self.exists(name):
            return self.overwrite(name, candidates)
        keys = list(keys)
        wanted = candidates.select(*keys).distinct()
        present = self.read(name).select(*keys).join(wanted, keys, "left_semi")
        fresh = candidates.join(present, keys, "left_anti")
        return self.append(name, fresh.select(*candidates.columns))

    def _data_files(self, path: str) -> int:
        fs, p = self._fs(path)
        files, n = fs.listFiles(p, True), 0
        while files.hasNext():
            n += files.next().getPath().getName().endswith(".parquet")
        return n

    def superseded(self, name: str) -> dict[str, int]:
        """Folders that the current table doesn't use, with their number of data files."""
        used = set(self._current(name).values())
        found = {}
        for leaf in self._folders_in(f"{self.root}/{name}"):
            folder = f"{self.root}/{name}/{leaf}"
            inside = [f"{folder}/{b}" for b in self._folders_in(folder) if _BUCKET.fullmatch(b)]
            if folder not in used and not used & set(inside):
                found[folder] = self._data_files(folder)
            else:
                found |= {b: self._data_files(b) for b in inside if b not in used}
        return found

    def expire(self, name: str) -> int:
        """Delete the superseded data that this store has written itself; returns the number of data files.

        Versions left by other runs stay. Only folders that no reader of the
        current table opens are deleted, in any order, so an interrupted run
        leaves every table readable and the next one goes on. Readers of an
        older version must have ended.
        """
        removed = 0
        for folder, files in self.superseded(name).items():
            version = folder if folder in self._made else folder.rsplit("/", 1)[0]
            if version in self._made:
                fs, p = self._fs(folder)
                fs.delete(p, True)
                removed += files
        return removed
