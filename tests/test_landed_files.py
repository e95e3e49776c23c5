"""Loading landed CSV files by header name, and the medallion refresh built
on it, over files written here."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from cargoline.plans import refresh as RF
from cargoline.schemas import RAW_COLUMNS, RAW_NAMES, RAW_SCHEMA
from cargoline.sources.csv_feed import csv_export, csv_load_by_name, load_lines_by_name, numbered_lines, read_exported, stream_landed_files
from cargoline.sources.feed import FEED_LINES_SCHEMA, read_feed_lines, table_path
from cargoline.sources.mapping import copy_mapped
from cargoline.sources.tables import TableStore
from cargoline.streaming.messages import landed_files, load_files_stream
from tests.compare import assert_same_rows


def _write(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")


def _row(values: dict) -> list[str]:
    return [values.get(n, "") for n in RAW_NAMES]


def test_by_name_binds_columns_by_header(spark, tmp_path):
    # Made-up files for the test: the second file lists its columns in a
    # different order and lacks one column.
    names = list(RAW_NAMES)
    first = {"Order_Item_Id": "11", "Sales": "10.5", "Type": "CASH", "Order_Date": "1/2/2024 3:04",
             "Shipping_Date": "1/3/2024 3:04", "Customer_City": '"Sao \\"Paulo\\""'}
    _write(tmp_path / "landing" / "a.csv", [",".join(names), ",".join(_row(first))])
    reordered = list(reversed(names))
    reordered.remove("Customer_Zipcode")
    second = {"Order_Item_Id": "12", "Type": "NULL", "Order_Date": "1/2/2024 3:04"}
    wrong = second | {"Sales": "NULL"}
    _write(tmp_path / "landing" / "deep" / "b.csv", [",".join(reordered), *[",".join(row.get(n, "") for n in reordered) for row in (second, wrong)]])
    loaded, rejected = csv_load_by_name(spark, str(tmp_path / "landing"), str(tmp_path / "parsed"))
    assert [(r.file_name[-5:], r.line_no, r.reason) for r in rejected.collect()] == [("b.csv", 3, "value")]
    rows = {r.Order_Item_Id: r for r in loaded.collect()}
    assert set(rows) == {11, 12}
    assert rows[11].Sales == 10.5 and rows[11].Type == "CASH" and rows[11].Customer_City == 'Sao "Paulo"'
    assert rows[12].Sales is None and rows[12].Type == "NULL"


def _fields(line: str) -> list[str] | None:
    """The fields of a line, character by character; none if a quotation mark stays open."""
    fields, field, quoted, i = [], "", False, 0
    while i < len(line):
        c = line[i]
        if quoted and line[i:i + 2] == '\\"':
            field, i = field + '"', i + 1
        elif c == '"' and (quoted or not field):
            quoted = not quoted
        elif c == "," and not quoted:
            fields.append(field)
            field = ""
        else:
            field += c
        i += 1
    return None if quoted else [*fields, field]


def _number(text: str, dt) -> float | int | None:
    try:
        return int(text) if dt.simpleString() == "bigint" else float(text)
    except ValueError:
        return None


@pytest.mark.parametrize("sample", ["small_dir", "odd_dir"])
def test_by_name_load_matches_a_plain_reading(spark, request, sample, tmp_path):
    # The last file is made up for the test: too many and too few fields, an open quotation mark, a text for a number.
    odd = ["Type,More,Order_Item_Id,Sales", 'a,"x, \\"y\\"",1,2.5', "a,b,1,2,", "a,b,1", 'a,"b,1,2', "a,b,x,2", 'NULL,"",2,', ",,,", '"",b,3,1e2', "é 🙂,b,4,-0.5"]
    stored = read_feed_lines(spark, table_path(request.getfixturevalue(sample), "lakehouse_lines"))
    lines = stored.unionByName(spark.createDataFrame([("odd.csv", i, line) for i, line in enumerate(odd, 1)], FEED_LINES_SCHEMA))
    files = {}
    for r in lines.collect():
        files.setdefault(r.file_name, {})[r.line_no] = r.line
    expected, rejects = [], []
    for name, numbered in files.items():
        header = _fields(numbered[1]) if 1 in numbered else None
        for no, line in numbered.items():
            if no == 1 or header is None:
                continue
            fields = _fields(line)
            if fields is None or len(fields) != len(header):
                rejects.append((name, no, "fields", line))
                continue
            texts = [dict(zip(reversed(header), reversed(fields))).get(n) or None for n in RAW_NAMES]
            row = [t if t is None or dt.simpleString() == "string" else _number(t, dt) for t, (_, dt) in zip(texts, RAW_COLUMNS)]
            if any(t is not None and v is None for t, v in zip(texts, row)):
                rejects.append((name, no, "value", line))
            else:
                expected.append(tuple(row))
    rows, rejected = load_lines_by_name(lines, str(tmp_path / "work"))
    assert rejects and {reason for _, _, reason, _ in rejects} == {"fields", "value"}
    assert_same_rows(rejected.collect(), rejects, "rejected lines")
    assert_same_rows(rows.collect(), expected, "loaded lines")


def test_lines_are_numbered_across_splits(spark, tmp_path):
    """Files made up for the test, read in splits of a few lines."""
    _write(tmp_path / "x" / "y" / "f.csv", [f"line {i}" for i in range(1, 3001)])
    _write(tmp_path / "x" / "g.csv", ["line 1", "line 2"])
    setting = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(setting)
    spark.conf.set(setting, 2000)
    try:
        lines = numbered_lines(spark, str(tmp_path / "x"), str(tmp_path / "work"))
    finally:
        spark.conf.set(setting, before)
    assert lines.count() == 3002 and lines.where("line != concat('line ', line_no)").count() == 0


def test_no_lines_load_by_name(spark, tmp_path):
    none = spark.createDataFrame([], FEED_LINES_SCHEMA)
    assert [part.count() for part in load_lines_by_name(none, str(tmp_path / "none"))] == [0, 0]


def test_medallion_refresh_upserts_by_item_id(spark, small_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "wh"))
    bronze = spark.read.parquet(os.path.join(small_dir, "order_feed.parquet"))
    counts = {r.table_name: r.rows for r in RF.medallion_refresh(store, bronze).collect()}
    ids = bronze.where(F.col("Order_Item_Id").isNotNull()).select("Order_Item_Id").distinct().count()
    assert counts["raw_supply_chain"] == ids
    assert counts["raw_supply_chain_rejects"] == bronze.where(F.col("Order_Item_Id").isNull()).count()
    assert counts["stg_supply_chain"] == ids
    assert counts["fact_shipping_performance"] > 0
    # Loading the same files again changes no table.
    again = {r.table_name: r.rows for r in RF.medallion_refresh(store, bronze).collect()}
    assert again == counts


def test_csv_export_round_trips_through_positional_load(spark, tiny_dir, tmp_path):
    src = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(tiny_dir, "order_updates.parquet"))
    csv_export(src, str(tmp_path / "out"))
    files = stream_landed_files(spark, str(tmp_path / "out"))
    store = TableStore(spark, str(tmp_path / "wh"))
    load_files_stream(files, store, str(tmp_path / "ck")).awaitTermination()
    back = landed_files(spark, store)
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
    # A restart over the same files adds nothing.
    load_files_stream(stream_landed_files(spark, str(tmp_path / "out")), store, str(tmp_path / "ck")).awaitTermination()
    assert landed_files(spark, store).count() == src.count()


def test_copy_mapped_to_second_warehouse_layout(spark):
    df = spark.createDataFrame(
        [tuple(None for _ in RAW_NAMES)], RAW_SCHEMA
    ).withColumn("Order_Zipcode", F.lit(12345).cast("long")).withColumn("Order_Item_Id", F.lit(3_000_000_000).cast("long"))
    df = df.withColumn("Product_Description", F.lit("x" * 9000)).withColumn("Order_Date", F.lit("1/2/2024 3:04"))
    row = copy_mapped(df).first().asDict()
    assert row["Order_Zipcode"] == "12345" and row["Order_Item_Id"] == 3_000_000_000
    assert len(row["Product_Description"]) == 9000 and row["order_date"] == "1/2/2024 3:04"
    assert "Order_Date" not in row


def test_wide_headers_lose_no_column(spark, tmp_path):
    names = [f"extra_{i}" for i in range(150)] + RAW_NAMES
    values = {"Order_Item_Id": "11", "Type": "CASH", "Warehouse_Name": "North"}
    (tmp_path / "wide").mkdir()
    (tmp_path / "wide" / "a.csv").write_text(",".join(names) + "\n" + ",".join(values.get(n, "") for n in names) + "\n")
    row = csv_load_by_name(spark, str(tmp_path / "wide"), str(tmp_path / "work"))[0].first()
    assert (row.Order_Item_Id, row.Type, row.Warehouse_Name) == (11, "CASH", "North")


def test_exported_files_stay_small_enough_for_one_reader(spark, tiny_dir, tmp_path):
    src = spark.read.schema(RAW_SCHEMA).parquet(os.path.join(tiny_dir, "order_updates.parquet")).coalesce(1)
    csv_export(src, str(tmp_path / "out"), rows_per_file=10)
    assert len(list((tmp_path / "out").glob("*.csv"))) == -(-src.count() // 10) > 1
    back = read_exported(spark, str(tmp_path / "out"))
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0
