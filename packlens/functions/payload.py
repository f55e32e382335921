"""Decoding of packet JSON into a typed header, four integer arrays and a reject reason.

A payload is rejected with the first reason that applies:

``missing_payload``  no payload, or empty or blank text
``malformed_json``   bytes that are not UTF-8, or text that is not one JSON object
``missing_array``    volt, temps, maxCell or minCell absent or not an array
``empty_array``      temps, maxCell or minCell empty
``too_many_cells``   more than 500 volt elements
``not_an_integer``   cell-data packets only: a null or non-integer array element,
                     or a missing or non-integer current while a cell reads above 200 mV
``bad_header``       cell-data packets only: imei, timeIn, timeData, seq, soc or
                     sumVolt absent or not numeric, or imei not all digits

Numbers may be quoted or bare; Spark's JSON reader hands every header field
over as its text, so both forms type the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from packlens.functions.numbers import (
    DIGITS_PATTERN,
    as_double,
    as_int,
    as_int_array,
    as_long,
    is_integer_text,
    is_number_text,
)

HEADER_FIELDS = ["imei", "type", "timeIn", "timeData", "seq", "current", "soc", "sumVolt"]
ARRAY_FIELDS = ["volt", "temps", "maxCell", "minCell"]
REASONS = [
    "missing_payload",
    "malformed_json",
    "missing_array",
    "empty_array",
    "too_many_cells",
    "not_an_integer",
    "bad_header",
]

_BAD = "_bad_record"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _BAD,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
# Header as text, arrays as arrays of element text.
_TYPED_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in HEADER_FIELDS]
    + [T.StructField(f, T.ArrayType(T.StringType())) for f in ARRAY_FIELDS]
    + [T.StructField(_BAD, T.StringType())]
)
# Every field as text: parses any JSON object, used only to tell a
# non-array array field apart from broken JSON.
_TEXT_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in HEADER_FIELDS + ARRAY_FIELDS]
    + [T.StructField(_BAD, T.StringType())]
)

PACKET_SCHEMA = T.StructType(
    [
        T.StructField("imei", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("timeIn", T.LongType()),
        T.StructField("timeData", T.LongType()),
        T.StructField("seq", T.IntegerType()),
        T.StructField("current", T.IntegerType()),
        T.StructField("soc", T.DoubleType()),
        T.StructField("sumVolt", T.DoubleType()),
        T.StructField("volt", T.ArrayType(T.IntegerType())),
        T.StructField("temps", T.ArrayType(T.IntegerType())),
        T.StructField("maxCell", T.ArrayType(T.IntegerType())),
        T.StructField("minCell", T.ArrayType(T.IntegerType())),
    ]
)
PACKET_COLUMNS = [f.name for f in PACKET_SCHEMA.fields]
HEADER_COLUMNS = PACKET_COLUMNS[:8]


def bytes_as_text(value: Column) -> Column:
    """UTF-8 bytes as text; null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def is_one_object(text: Column) -> Column:
    """Whether a text is a JSON object with nothing but white space around it.

    Parsers stop after the first object.  As the only element of an array the
    text is read to its end, unless a bracket after the object closes the array
    early.  Such a bracket does not close an object, so texts that may hold one are
    also read as the only field of an object.
    """
    element = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    field = F.size(F.json_object_keys(F.concat(F.lit('{"p":'), text, F.lit("}")))) == 1
    whole = element & F.when(text.rlike(r"\}\s*\]"), field).otherwise(F.lit(True))
    return F.coalesce(text.rlike(r"(?s)^\s*\{.*\}\s*$") & whole, F.lit(False))


def _any_bad_element(arr: Column) -> Column:
    return F.exists(arr, lambda x: ~is_integer_text(x))


def decode_payloads(df: DataFrame, text_col: str, *, not_utf8_col: str | None = None,
                    cell_type: str = "225", max_cells: int = 500, valid_above_mv: int = 200) -> DataFrame:
    """Adds the typed packet columns and ``reason`` (null when accepted) to ``df``.

    ``text_col`` holds the payload as text, null when there is none;
    ``not_utf8_col`` marks rows whose bytes existed but were not UTF-8.  The
    JSON is parsed once per row; a second, all-text parse runs only for rows
    the first parse could not type, to tell a non-array field from broken JSON.
    """
    text = F.col(text_col)
    not_utf8 = F.lit(False) if not_utf8_col is None else F.coalesce(F.col(not_utf8_col), F.lit(False))
    parsed = F.col("_parsed")
    staged = df.withColumn("_parsed", F.from_json(text, _TYPED_SCHEMA, _JSON_OPTIONS))
    loose_ok = F.when(
        parsed[_BAD].isNotNull(), F.from_json(text, _TEXT_SCHEMA, _JSON_OPTIONS)[_BAD].isNull()
    )
    blank = ~not_utf8 & (text.isNull() | text.rlike(r"^\s*$"))
    object_shaped = is_one_object(text)
    broken = (
        not_utf8
        | ~object_shaped
        | parsed.isNull()
        | (parsed[_BAD].isNotNull() & ~F.coalesce(loose_ok, F.lit(False)))
    )
    arrays_missing = parsed[_BAD].isNotNull()
    for f in ARRAY_FIELDS:
        arrays_missing = arrays_missing | parsed[f].isNull()
    empty = (F.size(parsed["temps"]) == 0) | (F.size(parsed["maxCell"]) == 0) | (F.size(parsed["minCell"]) == 0)
    too_many = F.size(parsed["volt"]) > max_cells
    is_cell_type = F.coalesce(parsed["type"] == F.lit(cell_type), F.lit(False))
    bad_element = _any_bad_element(parsed["volt"])
    for f in ARRAY_FIELDS[1:]:
        bad_element = bad_element | _any_bad_element(parsed[f])
    live_cell = F.exists(parsed["volt"], lambda x: x.try_cast("double") > F.lit(valid_above_mv))
    bad_current = live_cell & ~is_integer_text(parsed["current"])
    bad_header = ~F.coalesce(parsed["imei"].rlike(DIGITS_PATTERN), F.lit(False))
    for f in ["timeIn", "timeData", "seq", "soc", "sumVolt"]:
        bad_header = bad_header | ~is_number_text(parsed[f])
    reason = (
        F.when(blank, F.lit("missing_payload"))
        .when(broken, F.lit("malformed_json"))
        .when(arrays_missing, F.lit("missing_array"))
        .when(empty, F.lit("empty_array"))
        .when(too_many, F.lit("too_many_cells"))
        .when(is_cell_type & (bad_element | bad_current), F.lit("not_an_integer"))
        .when(is_cell_type & bad_header, F.lit("bad_header"))
    )
    decoded = F.struct(
        parsed["imei"].alias("imei"),
        parsed["type"].alias("type"),
        as_long(parsed["timeIn"]).alias("timeIn"),
        as_long(parsed["timeData"]).alias("timeData"),
        as_int(parsed["seq"]).alias("seq"),
        as_int(parsed["current"]).alias("current"),
        as_double(parsed["soc"]).alias("soc"),
        as_double(parsed["sumVolt"]).alias("sumVolt"),
        as_int_array(parsed["volt"]).alias("volt"),
        as_int_array(parsed["temps"]).alias("temps"),
        as_int_array(parsed["maxCell"]).alias("maxCell"),
        as_int_array(parsed["minCell"]).alias("minCell"),
        reason.alias("reason"),
    )
    # The decoded fields come out of a generator over the parsed struct.  A
    # filter on them (say, on reason) cannot be pushed below a generator, so
    # it never copies the JSON parse into its own condition.
    return staged.select(*df.columns, F.inline(F.array(decoded)))
