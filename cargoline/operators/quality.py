"""Data-quality assertions as DataFrames of failure counts.

Each check returns rows of ``(table_name, column_name, check_name, parent,
failures)``; an assertion passes when ``failures`` is 0. Not-null checks of
one table share a single scan, all key checks of a suite share one grouped
pass, and the results are unioned into one plan so Spark schedules them
together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

def check_not_null(df: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """Null count of each column, all in one pass over the table."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
    stacked = counts.select(
        F.inline(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failures")) for c in columns])
        )
    )
    return stacked.select(
        F.lit(table).alias("table_name"),
        "column_name",
        F.lit("not_null").alias("check_name"),
        F.lit(None).cast("string").alias("parent"),
        F.col("failures").cast("long").alias("failures"),
    )


def check_keys(tables: Mapping[str, DataFrame], assertions: Sequence[tuple[str, str, str, str | None]]) -> DataFrame:
    """Unique and relationship assertions over many tables in one grouped pass.

    An assertion is (table, column, ``unique`` or ``relationships``, parent as
    ``table.column``). A unique column fails once per non-null value that
    occurs on more than one row; a relationship once per row whose non-null key
    the parent column lacks. Every table is read once and gives up its keys,
    marked with the column that they are compared with. Grouped by it and by
    value, one shuffle answers all assertions, and a frequent key is one row
    per map task.
    """
    compared: dict[str, list[str]] = {}
    for table, column, _, parent in assertions:
        own, name = parent or f"{table}.{column}", f"{table}.{column}"
        members = compared.setdefault(own, [own])
        if name not in members:
            members.append(name)
    numbers = {own: i for i, own in enumerate(compared)}
    entries: dict[str, list[str]] = {}
    for own, members in compared.items():
        for place, name in enumerate(members):
            table, column = name.split(".")
            entries.setdefault(table, []).append(f"struct({numbers[own]} as compared, {place} as place, cast(`{column}` as string) as value)")
    keys = union_all([tables[t].selectExpr(f"inline(array({', '.join(found)}))") for t, found in entries.items()]).where("value is not null")
    places = range(max(map(len, compared.values())))
    per_value = keys.groupBy("compared", "value").agg(*[F.count_if(F.col("place") == i).alias(f"n{i}") for i in places])
    failures = ["count_if(n0 > 1)"] + [f"coalesce(sum(if(n0 = 0, n{i}, 0)), 0)" for i in places if i]
    found = per_value.groupBy("compared").agg(F.expr(f"array({', '.join(failures)})").alias("failures")).agg(
        F.map_from_entries(F.collect_list(F.struct("compared", "failures"))).alias("found"))
    rows = []
    for table, column, check, parent in assertions:
        own = parent or f"{table}.{column}"
        place = compared[own].index(f"{table}.{column}")
        rows.append(f"struct('{table}' as table_name, '{column}' as column_name, '{check}' as check_name, "
                    f"{repr(parent) if parent else 'cast(null as string)'} as parent, coalesce(found[{numbers[own]}][{place}], 0L) as failures)")
    return found.selectExpr(f"inline(array({', '.join(rows)}))")


def check_accepted_values(df: DataFrame, table: str, column: str, values: Sequence) -> DataFrame:
    """Number of distinct non-null values outside ``values``."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values)).agg(
        F.count_distinct(column).alias("failures")
    )
    return bad.select(
        F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), F.lit("accepted_values").alias("check_name"),
        F.lit(None).cast("string").alias("parent"), F.col("failures").cast("long"))


def check_not_empty(df: DataFrame, table: str) -> DataFrame:
    """One row: the table's row count and whether it holds any row."""
    return df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(table).alias("table_name"), "row_count", (F.col("row_count") > 0).alias("passed")
    )


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityError(Exception):
    """Raised when assertions of a report fail; the message names them."""

    def __init__(self, failed: Sequence[Row]):
        super().__init__("; ".join(", ".join(f"{k}={v}" for k, v in row.asDict().items() if v is not None) for row in failed))
        self.failures = len(failed)


def require_passing(report: DataFrame) -> None:
    """Stop the run unless every assertion of the report passes."""
    failed = report.where(F.col("failures") > 0).collect()
    if failed:
        raise QualityError(failed)
