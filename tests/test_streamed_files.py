"""CSV files loaded as they land."""

from __future__ import annotations

from cargoline.schemas import RAW_NAMES
from cargoline.sources.csv_feed import stream_landed_files
from cargoline.sources.tables import TableStore
from cargoline.streaming.messages import landed_files, load_files_stream, rejected_lines


def test_rejected_lines_keep_their_text(spark, tmp_path):
    def line(**values: str) -> str:
        return ",".join(values.get(name, "") for name in RAW_NAMES)

    good, misfit, short = line(Order_Item_Id="7"), line(Order_Item_Id="8", Order_Item_Quantity="x", Customer_City='"Bonn, ""Mitte"""'), "CASH,1"
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("\n".join([",".join(RAW_NAMES), good, misfit, short]) + "\n")
    store = TableStore(spark, str(tmp_path / "wh"))
    load_files_stream(stream_landed_files(spark, str(tmp_path / "in")), store, str(tmp_path / "progress")).awaitTermination()
    assert [r.Order_Item_Id for r in landed_files(spark, store).collect()] == [7]
    assert {r.line for r in rejected_lines(spark, store).collect()} == {misfit, short}


def test_many_small_files_share_a_batch(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(40):
        row = ",".join(str(i) if name == "Order_Item_Id" else "" for name in RAW_NAMES)
        (tmp_path / "in" / f"{i}.csv").write_text(f"{','.join(RAW_NAMES)}\n{row}\n")
    store = TableStore(spark, str(tmp_path / "wh"))
    files = stream_landed_files(spark, str(tmp_path / "in"), max_bytes_per_trigger=1 << 20)
    load_files_stream(files, store, str(tmp_path / "progress")).awaitTermination()
    assert sorted(r.Order_Item_Id for r in landed_files(spark, store).collect()) == list(range(40))
    assert len(list((tmp_path / "wh" / "landed_files").glob("batch=*"))) == 1
