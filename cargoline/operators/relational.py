"""Per-key selection, outer lookups and keyed merges.

All operators are compositions of DataFrame operations; none collects data to
the driver. Per-key selection is an aggregate, so Spark combines rows on the
map side before the shuffle and a hot key costs one row per map task.
"""

from __future__ import annotations

from collections.abc import Sequence
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows whose lookup key holds a null can never match; they are spread over this
# many join partitions instead of all hashing to the partition of null.
NULL_KEY_SPREAD = 4096


def _q(name: str) -> str:
    return f"`{name}`"


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one whole row per key: the lowest by ``order_by``, nulls last.

    Ties are broken by the remaining columns, so the choice is deterministic
    and does not depend on partitioning. Null keys form one group.
    """
    keys = list(keys)
    # Every column is packed once, where it decides first.
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    fields = [f"{_q(c)} is null as __null{i}, {_q(c)}" for i, c in enumerate(order_by)] + [_q(c) for c in rest]
    picked = df.groupBy(*keys).agg(F.expr(f"min(struct({', '.join(fields)}))").alias("__row"))
    return picked.selectExpr(*[_q(c) if c in keys else f"__row.{_q(c)} as {_q(c)}" for c in df.columns])


def lookup(
    df: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    null_safe: Sequence[str] = (),
    spread_nulls: bool = True,
) -> DataFrame:
    """Left-join ``dim`` on equal columns, keeping every row of ``df``.

    Plain equality never matches null, so a row with a null in a plain key
    column keeps null dimension attributes; columns in ``null_safe`` match
    null to null. A row matching several dimension rows is repeated once per
    match. Null-keyed rows get a spread value in an extra join column so they
    do not pile up in one shuffle partition (the value only places rows that
    can match nothing, so any placement is correct and no extra column has
    to be read to compute it); pass ``spread_nulls=False`` when ``df`` holds
    at most a few null keys (for example one row per key), which keeps its
    existing partitioning usable by the join.
    """
    on = list(on)
    plain = [c for c in on if c not in null_safe]
    rest = [c for c in dim.columns if c not in on]
    spread = bool(plain) and spread_nulls
    d_cols = [f"{_q(c)} as {_q('__k_' + c)}" for c in on] + [_q(c) for c in rest]
    conds = [
        f"{_q(c)} <=> {_q('__k_' + c)}" if c in null_safe else f"{_q(c)} = {_q('__k_' + c)}" for c in on
    ]
    left = df
    if spread:
        any_null = " or ".join(f"{_q(c)} is null" for c in plain)
        left = df.selectExpr(
            "*",
            f"cast(case when {any_null} then pmod(monotonically_increasing_id(), {NULL_KEY_SPREAD}) + 1 else 0 end as int) as __spread",
        )
        # Always 0, but not a constant: the optimiser would drop a constant
        # from the join keys, and null-keyed rows would share a partition.
        d_cols.append(f"pmod(hash({', '.join(_q(c) for c in plain)}), 1) as __spread_d")
        conds.append("__spread = __spread_d")
    joined = left.join(dim.selectExpr(*d_cols), F.expr(" and ".join(conds)), "left")
    return joined.selectExpr(*[_q(c) for c in df.columns], *[_q(c) for c in rest])


def upsert_by_key(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Replace target rows whose key occurs in ``source`` and insert new keys.

    ``source`` must already hold one row per key and no null key. Target rows
    with a null key, or a key absent from the source, stay as they are; no
    row is deleted.
    """
    kept = target.join(source.select(key), key, "left_anti").select(*target.columns)
    return kept.unionByName(source.select(*target.columns))


def one_row_per_key(source: DataFrame, key: str, latest_by: Sequence[str] = ()) -> DataFrame:
    """Collapse a batch to one row per key.

    With ``latest_by`` the row greatest by those columns wins (the latest
    arrival); the remaining columns break ties, so exact repeats become one
    row and the choice never depends on partitioning. The ``latest_by``
    columns are not part of the result.
    """
    rest = [c for c in source.columns if c != key and c not in latest_by]
    packed = F.struct(*[F.col(c) for c in latest_by], *[F.col(c) for c in rest])
    agg = F.max(packed) if latest_by else F.min(packed)
    picked = source.groupBy(key).agg(agg.alias("__row"))
    out_cols = [c for c in source.columns if c not in latest_by]
    return picked.select(F.col(key), *[F.col(f"__row.{c}").alias(c) for c in rest]).select(*out_cols)


def split_null_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a batch into rows with a key and rows without one."""
    return df.where(F.col(key).isNotNull()), df.where(F.col(key).isNull())


def after_high_water_mark(source: DataFrame, target: DataFrame, col: str) -> DataFrame:
    """Keep source rows dated strictly after the target's latest ``col``.

    Rows with a null ``col`` are left out; an empty or undated target keeps
    every source row. The mark is a scalar subquery: one aggregate over the
    target, evaluated once and compared per row.
    """
    mark = target.agg(F.max(col)).scalar()
    return source.where(F.coalesce(F.col(col) > mark, mark.isNull()))
