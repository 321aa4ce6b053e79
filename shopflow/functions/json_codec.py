"""The JSON message format of one event.

A message value is one UTF-8 JSON object with the nine event keys.  Decoding
is permissive: a value that is not one JSON object decodes to nine NULLs, a
field of the wrong type becomes NULL on its own, unknown keys are ignored,
and the bare ``NaN`` token is accepted (in a text field it reads as the
quoted five-character marker, in ``price`` as the double NaN).  A number in a
text field keeps its text as written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopflow.functions.timeparse import parse_event_time
from shopflow.schema import EVENT_COLUMNS, MESSAGE_EVENT_SCHEMA

_CORRUPT = "_corrupt_record"
_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT, "allowSingleQuotes": "false"}

# Typed fields plus the parser's corrupt-record slot.  The slot is also set
# when only one field has the wrong type, so it alone cannot tell a broken
# payload from a mistyped field.
_TYPED_SCHEMA = T.StructType(
    list(MESSAGE_EVENT_SCHEMA.fields) + [T.StructField(_CORRUPT, T.StringType(), True)]
)
# A value is parsed as the first element of an array that ends with this mark.
# Only a value that is one object, with nothing after it, leaves two elements.
_END = "_end_of_value"
_SHAPE_SCHEMA = T.ArrayType(T.StructType([T.StructField(_END, T.BooleanType(), True)]))

ENCODE_OPTIONS = {"ignoreNullFields": "false"}
# Timestamps are written in UTC with all six fraction digits.
ROUND_TRIP_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
    "timeZone": "UTC",
}


def value_text(value: Column) -> Column:
    """Message bytes as UTF-8 text; invalid byte sequences become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` is one JSON object.

    ``parsed`` is the typed parse of ``text``, which ignores what follows the
    first object.  The shape-only parse runs just for rows that the typed parse
    flagged or that hold more than one closing brace, which are few.
    """
    shape = F.from_json(F.concat(F.lit("["), text, F.lit(f',{{"{_END}":true}}]')), _SHAPE_SCHEMA, _OPTIONS)
    alone = (F.size(shape) == 2) & F.get(shape, F.lit(0)).isNotNull() & F.get(shape, F.lit(1))[_END]
    return (
        text.isNotNull()
        & parsed.isNotNull()
        & text.rlike(r"\}\s*\z")
        & F.when(parsed[_CORRUPT].isNull() & text.rlike(r"\A[^}]*\}\s*\z"), F.lit(True)).otherwise(
            F.coalesce(alone, F.lit(False))
        )
    )


def _top_level(text: Column) -> Column:
    """A JSON object's text without its braces and without what nested objects and arrays hold."""
    pieces = F.regexp_extract_all(text, F.lit(r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\]]|[^"{}\[\]]+'), F.lit(0))

    def step(state: Column, piece: Column) -> Column:
        turn = F.when(piece.isin("{", "["), 1).when(piece.isin("}", "]"), -1).otherwise(0)
        kept = F.when((turn == 0) & (state["depth"] == 1), F.concat(state["text"], piece)).otherwise(state["text"])
        return F.struct((state["depth"] + turn).alias("depth"), kept.alias("text"))

    flat = F.aggregate(pieces, F.struct(F.lit(0).alias("depth"), F.lit("").alias("text")), step)["text"]
    return F.when(text.rlike(r"(?s)\A[^{\[]*\{.*[{\[]"), flat).otherwise(text)


def _token(text: Column, name: str) -> Column:
    """A field's number or bare word as written, empty for a quoted value.

    Inside string values quotes are escaped, so the pattern can only match a
    key.  Of a repeated key the last one counts, as for the parser.
    """
    return F.regexp_extract(_top_level(text), rf'(?s)\A.*"{name}"\s*:\s*([^\s",}}\[{{]*)', 1)


def _as_written(value: Column, text: Column, name: str) -> Column:
    """A text field; the parser shortens numbers with a fraction or exponent, such as 1.50."""
    shortened = value.rlike(r"\A-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z") & value.rlike("[.eE]")
    return F.when(shortened, F.coalesce(F.nullif(_token(text, name), F.lit("")), value)).otherwise(value)


def _number(value: Column, text: Column, name: str) -> Column:
    """A double field; the parser also reads quoted and bare words such as "NaN" and Infinity as numbers."""
    odd = F.isnan(value) | (F.abs(value) == float("inf"))
    return F.when(odd, F.when(_token(text, name).rlike(r"\A(NaN\z|-?[0-9])"), value)).otherwise(value)


def decode_event_frame(df: DataFrame, text: Column, keep: list[str]) -> DataFrame:
    """Columns ``keep`` plus the nine typed event fields and ``is_object``.

    The parser runs once per row inside a generator (``inline``); the fields
    are then read from its struct.  The generator also stops a later filter
    (such as the cleaning rule) from being pushed below it, where it would
    copy the parser into the filter and parse every value again.
    """
    parsed = F.from_json(text, _TYPED_SCHEMA, _OPTIONS)
    staged = df.select(
        *keep, F.inline(F.array(F.struct(parsed.alias("_parsed"), text.alias("_text"))))
    )
    # The object test is computed once in its own projection; Catalyst does not
    # merge it into the next one, where it would be copied into every field.
    flagged = staged.select(
        *keep, "_parsed", "_text", is_json_object(F.col("_text"), F.col("_parsed")).alias("is_object")
    )
    ok = F.col("is_object")
    fields = []
    for name in EVENT_COLUMNS:
        value = F.col("_parsed")[name]
        if name == "event_time":
            value = parse_event_time(value)
        elif name == "price":
            value = _number(value, F.col("_text"), name)
        elif isinstance(MESSAGE_EVENT_SCHEMA[name].dataType, T.StringType):
            value = _as_written(value, F.col("_text"), name)
        fields.append(F.when(ok, value).alias(name))
    return flagged.select(*keep, *fields, ok)


def encode_event(cols: list[Column], options: dict[str, str] | None = None) -> Column:
    """One JSON object with the given columns as keys; NULL becomes JSON null."""
    return F.to_json(F.struct(*cols), options or ENCODE_OPTIONS)


def nan_price_as_token(json_text: Column) -> Column:
    """Write a NaN price as the bare ``NaN`` token instead of the string ``"NaN"``.

    Inside string values quotes are escaped, so the pattern can only match the
    ``price`` key itself.
    """
    return F.regexp_replace(json_text, r'"price":"NaN"', '"price":NaN')
