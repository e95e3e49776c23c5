"""Deterministic hashed surrogate keys and integer calendar keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The text that stands for a null key part, so keys agree with those built by
# other tools of the same warehouse.
NULL_PART = "_dbt_utils_surrogate_key_null_"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _sql_name(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def surrogate_key(*parts: str | Column) -> Column:
    """Lower-case hex MD5 of the parts' texts joined by ``-``.

    A null part is written as a fixed sentinel, integers as plain decimal text
    and dates as ``yyyy-MM-dd``, so the same natural key always hashes alike.
    Parts named by column are combined in one SQL expression, which keeps
    plan construction cheap for wide keys.
    """
    if all(isinstance(p, str) for p in parts):
        texts = ", ".join(f"coalesce(cast({_sql_name(p)} as string), '{NULL_PART}')" for p in parts)
        return F.expr(f"md5(concat_ws('-', {texts}))")
    texts = [F.coalesce(_col(p).cast("string"), F.lit(NULL_PART)) for p in parts]
    return F.md5(F.concat_ws("-", *texts))


def key_if_present(*parts: str | Column, required: tuple[str | Column, ...] | None = None) -> Column:
    """The surrogate key of ``parts``, or null when a required part is null.

    This is the result of an equality lookup into a dimension that holds every
    tuple: any null part in a plain ``=`` join finds nothing.
    """
    need = parts if required is None else required
    if all(isinstance(p, str) for p in need):
        return F.when(F.expr(" and ".join(f"{_sql_name(p)} is not null" for p in need)), surrogate_key(*parts))
    cond = None
    for p in need:
        c = _col(p).isNotNull()
        cond = c if cond is None else cond & c
    return F.when(cond, surrogate_key(*parts))


def date_key(c: str | Column) -> Column:
    """The date as the integer ``yyyyMMdd``; null for a null date."""
    if isinstance(c, str):
        d = _sql_name(c)
        return F.expr(f"cast(year({d}) * 10000 + month({d}) * 100 + day({d}) as int)")
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")
