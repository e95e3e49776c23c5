"""Replicas of the marts in a second location.

``mirror`` copies every mart as a full snapshot and verifies the copy as a
multiset of rows (nulls equal to nulls). ``sync_changes`` applies only the
inserted and updated rows of each mart, per key, keeping rows that exist in
the replica alone. Both find differences by the sum of the rows' hashes, so
whole rows are shuffled only where tables do differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoline.operators import quality as Q
from cargoline.plans.model import MART_KEYS, MART_NAMES
from cargoline.sources.tables import TableStore


def _count(df: DataFrame, alias: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(alias))


def _hash_sums(df: DataFrame, sign: int = 1) -> list[Column]:
    """The number of rows and the sum of their 64-bit hashes, which equal multisets of rows share.

    Nulls leave a hash unchanged, so it also covers which columns are null.
    The hash is summed in halves, which can't overflow.
    """
    cols = sorted(df.columns)
    digest = F.xxhash64(*cols, *[F.col(c).isNull() for c in cols])
    return [F.lit(sign), sign * F.shiftrightunsigned(digest, 32), sign * digest.bitwiseAND(F.lit((1 << 32) - 1))]


def _same_rows(a: DataFrame, b: DataFrame) -> bool:
    """Whether two tables hold the same multiset of rows; other tables pass once in 2^64 times."""
    return len({tuple(df.select(*[c.alias(f"s{i}") for i, c in enumerate(_hash_sums(df))]).agg(
        *[F.coalesce(F.sum(f"s{i}"), F.lit(0)) for i in range(3)]).first()) for df in (a, b)}) == 1


def row_differences(new: DataFrame, old: DataFrame) -> DataFrame:
    """Rows whose count differs between two tables, compared as multisets.

    Both tables are tagged (+1 for ``new``, -1 for ``old``), unioned and
    grouped by every column once, so the comparison costs one shuffle with
    map-side combining; nulls equal nulls. ``__diff`` > 0 counts copies only
    in ``new``, < 0 copies only in ``old``.
    """
    cols = new.columns
    tagged = new.select(*cols, F.lit(1).alias("__tag")).unionByName(old.select(*cols, F.lit(-1).alias("__tag")))
    return tagged.groupBy(*cols).agg(F.sum("__tag").alias("__diff")).where(F.col("__diff") != 0)


def mirror(source: TableStore, replica: TableStore, names: list[str] | None = None) -> DataFrame:
    """Overwrite each replica table with its source mart and compare them.

    One row per mart: source and replica row counts, source rows missing from
    the replica and replica rows not in the source, counted as multisets.
    """
    rows = []
    for name in names or MART_NAMES:
        src = source.read(name)
        rep = replica.overwrite(name, src)
        same = _same_rows(src, rep)
        diff = row_differences(src.limit(0) if same else src, rep.limit(0) if same else rep).agg(
            F.coalesce(F.sum(F.when(F.col("__diff") > 0, F.col("__diff"))), F.lit(0)).alias("missing_rows"),
            F.coalesce(F.sum(F.when(F.col("__diff") < 0, -F.col("__diff"))), F.lit(0)).alias("extra_rows"),
        )
        stats = diff.select(
            F.lit(name).alias("table_name"),
            _count(src, "n").scalar().alias("source_rows"),
            _count(rep, "n").scalar().alias("replica_rows"),
            F.col("missing_rows").cast("long"),
            F.col("extra_rows").cast("long"),
        )
        rows.append(stats)
    return Q.union_all(rows)


def changed_keys(new: DataFrame, old: DataFrame, key: str) -> DataFrame:
    """Keys of ``new`` whose rows differ from ``old``'s rows for that key, and whether ``old`` has the key (``known``).

    Rows are compared as multisets, so shared keys and repeated rows are
    handled. Only keys and hashes are shuffled; a changed key is missed once
    in 2^64 times. Null keys are left out.
    """
    sides = [df.where(F.col(key).isNotNull()).select(
        key, *[c.alias(f"__s{i}") for i, c in enumerate(_hash_sums(df, sign))]) for df, sign in ((new, 1), (old.select(*new.columns), -1))]
    sums = sides[0].unionByName(sides[1]).groupBy(key).agg(
        *[F.sum(f"__s{i}").alias(f"__s{i}") for i in range(3)], F.max("__s0").alias("__new"), F.min("__s0").alias("__old"))
    return sums.where("__new = 1 and (__s0 != 0 or __s1 != 0 or __s2 != 0)").select(key, (F.col("__old") == -1).alias("known"))


def sync_changes(new: DataFrame, replica: TableStore, name: str, key: str) -> DataFrame:
    """Apply inserted and updated keys of ``new`` to the replica table.

    Returns one row: keys inserted, keys updated and the replica's rows
    after the sync. Keys only in the replica are kept. The changed keys are
    stored beside the replica table, so their size is known when they are joined.
    """
    old = replica.read(name)
    changed = replica.overwrite(f"{name}_changed_keys", changed_keys(new, old, key))
    keys = changed.select(key)
    kept = old.join(keys, key, "left_anti").select(*old.columns)
    applied = kept.unionByName(new.join(keys, key, "left_semi").select(*old.columns))
    out = replica.overwrite(name, applied)
    summary = changed.agg(F.count_if(~F.col("known")).alias("inserted"), F.count_if("known").alias("updated"))
    return summary.select(
        F.lit(name).alias("table_name"), "inserted", "updated", _count(out, "n").scalar().alias("replica_rows")
    )


def sync_all(source: TableStore, replica: TableStore, names: list[str] | None = None) -> DataFrame:
    """Apply each mart's inserted and updated rows to its replica."""
    return Q.union_all([sync_changes(source.read(n), replica, n, MART_KEYS[n]) for n in names or MART_NAMES])
