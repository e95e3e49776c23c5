"""JSON order records: encoding for publication and strict decoding.

Decoding parses each message once into a semi-structured ``variant`` and
checks every raw column's JSON type on the JVM side, so a quoted number in
an integer field or a number in a text field is caught rather than silently
coerced. Unknown keys are ignored and missing keys read as null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cargoline.schemas import RAW_COLUMNS, RAW_NAMES

ITEM_ID = "Order_Item_Id"
_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_FLOATING = ("FLOAT", "DOUBLE")


def encode_record(cols: list[str] | None = None) -> Column:
    """One JSON object per row with every raw column, nulls written as null."""
    names = RAW_NAMES if cols is None else cols
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})


def json_kind(v: Column, key: str) -> Column:
    """The JSON type of ``key`` in object ``v``: BIGINT, DECIMAL(p,s), DOUBLE,
    STRING, VOID for an explicit null, OBJECT/ARRAY for nesting; null when
    the key is absent."""
    return F.schema_of_variant(F.variant_get(v, f"$.{key}", "variant"))


def _type_code(dt: T.DataType) -> str:
    if isinstance(dt, T.LongType):
        return "integer"
    if isinstance(dt, T.DoubleType):
        return "number"
    return "string"


def _fits(kind: Column, expected: Column) -> Column:
    """Whether a JSON value of ``kind`` fits a column expecting ``expected``;
    an absent key and an explicit null always fit."""
    integral = kind.isin(*_INTEGRAL)
    number = integral | kind.isin(*_FLOATING) | kind.startswith("DECIMAL")
    return (
        kind.isNull()
        | (kind == F.lit("VOID"))
        | ((expected == F.lit("integer")) & integral)
        | ((expected == F.lit("number")) & number)
        | ((expected == F.lit("string")) & (kind == F.lit("STRING")))
    )


def _value(v: Column, key: str, dt: T.DataType) -> Column:
    return F.try_variant_get(v, f"$.{key}", dt.simpleString())


def decode_records(df: DataFrame, value_col: str = "value", keep: list[str] | None = None) -> DataFrame:
    """Decode JSON records into the 64 raw columns plus ``rejected``.

    A record is rejected when it is null or not a JSON object, lacks a
    non-null ``Order_Item_Id`` (exact case), or holds a raw column whose
    value does not fit its type: integers need an integral number, doubles
    any number, text a string. ``keep`` columns are carried along.
    """
    keep = keep or []
    v = F.try_parse_json(F.col(value_col))
    parsed = df.select(*keep, F.col(value_col), v.alias("__v"))
    vv = F.col("__v")
    kinds = F.array(*[json_kind(vv, n) for n in RAW_NAMES])
    typed = parsed.select(
        *keep,
        F.col(value_col),
        F.coalesce(F.schema_of_variant(vv).startswith("OBJECT"), F.lit(False)).alias("__object"),
        kinds.alias("__kinds"),
        *[_value(vv, n, dt).alias(n) for n, dt in RAW_COLUMNS],
    )
    expected = F.array(*[F.lit(_type_code(dt)) for _, dt in RAW_COLUMNS])
    fits = F.forall(F.zip_with(F.col("__kinds"), expected, _fits), lambda ok: ok)
    id_kind = F.col("__kinds")[RAW_NAMES.index(ITEM_ID)]
    has_id = id_kind.isNotNull() & (id_kind != F.lit("VOID"))
    ok = F.col("__object") & has_id & fits
    return typed.select(
        *keep,
        F.col(value_col),
        *RAW_NAMES,
        (~F.coalesce(ok, F.lit(False))).alias("rejected"),
    )
