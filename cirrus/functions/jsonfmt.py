"""Strict JSON decoding and RFC 3339 time handling, all JVM-side.

``with_json`` decodes a text column once, with a declared schema: the text must be
exactly one JSON object, and every member must have its declared type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, IntegerType, StringType, StructField, StructType, VariantType

STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_corrupt",
    "allowNonNumericNumbers": "false",
    "allowSingleQuotes": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
}
# Closes the wrapper that a text is decoded in; no text may hold it as a name of its own.
END = "__end"

# RFC 3339 date-time: date, 'T', time with optional fraction, then Z or an offset.
RFC3339 = r"^(\d{4}-\d{2}-\d{2})[Tt](\d{2}:\d{2}:\d{2})(\.\d+)?([Zz]|[+-]\d{2}:\d{2})$"
# Minute-precision local time of the weather API, e.g. 2025-06-29T05:00.
API_MINUTE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}$"


def _wrapped(df: DataFrame, text_col: str, element: str) -> tuple[DataFrame, Column]:
    """Add the text as the first element of ``__end``, and the test that it is one whole JSON value.

    The text is decoded inside ``{"__end": [text, {"__end": 1}]}``, so text after the value spoils
    the wrapper.  ``inline`` keeps later filters above the decoding, which so happens once per row.
    """
    text = F.concat(F.lit(f'{{"{END}":['), F.col(text_col), F.lit(f',{{"{END}":1}}]}}'))
    parsed = F.from_json(text, f"`{END}` ARRAY<{element}>, _corrupt STRING", STRICT_OPTIONS)
    rows = df.select(*[f"`{c}`" for c in df.columns], F.inline(F.array(parsed)))
    whole = (F.size(END) == 2) & ~F.col(text_col).contains(f'"{END}"')
    return rows, F.coalesce(whole, F.lit(False))


def _with_variants(kind: DataType) -> DataType:
    """The type with VARIANT for text: the JSON reader would turn numbers and objects into text."""
    if isinstance(kind, StringType):
        return VariantType()
    if isinstance(kind, ArrayType):
        return ArrayType(_with_variants(kind.elementType))
    if isinstance(kind, StructType):
        return StructType([StructField(f.name, _with_variants(f.dataType)) for f in kind])
    return kind


def _texts_are_texts(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StringType):
        return F.coalesce(F.schema_of_variant(value).isin("STRING", "VOID"), F.lit(True))
    if isinstance(kind, ArrayType) and _with_variants(kind) != kind:
        return F.coalesce(F.forall(value, lambda x: _texts_are_texts(x, kind.elementType)), F.lit(True))
    good = F.lit(True)
    for f in kind if isinstance(kind, StructType) else []:
        good = good & _texts_are_texts(value.getField(f.name), f.dataType)
    return good


def _plain(value: Column, kind: DataType) -> Column:
    """The value with its declared types again; a missing struct becomes one of NULLs."""
    if isinstance(kind, StringType):
        return value.cast("string")
    if isinstance(kind, ArrayType) and _with_variants(kind) != kind:
        return F.transform(value, lambda x: _plain(x, kind.elementType))
    if isinstance(kind, StructType):
        return F.struct(*[_plain(value.getField(f.name), f.dataType).alias(f.name) for f in kind])
    return value


def with_json(df: DataFrame, text_col: str, ddl: str, out: str) -> DataFrame:
    """Add ``out``, the JSON object in ``text_col`` as a struct of ``ddl``, and boolean ``out_ok``.

    ``out_ok`` is false for NULL, for anything but exactly one JSON object, and where a member has
    another type than declared (a number for text, text or a fraction for an integer).  Members may
    be missing or null; others are ignored.  ``out`` means nothing where ``out_ok`` is false.
    """
    kind = StructType.fromDDL(ddl)
    loose = StructType([*_with_variants(kind), StructField(END, IntegerType())])
    rows, whole = _wrapped(df, text_col, loose.simpleString())
    value = F.get(END, F.lit(0))
    good = (whole & F.col("_corrupt").isNull() & value.isNotNull() & _texts_are_texts(value, kind)
            & F.coalesce(F.get(END, F.lit(1)).getField(END) == 1, F.lit(False)))
    return rows.select(*[f"`{c}`" for c in df.columns], _plain(value, kind).alias(out), good.alias(f"{out}_ok"))


def with_json_type(df: DataFrame, text_col: str, out: str) -> DataFrame:
    """Add ``out``, the type of the one JSON value in ``text_col`` (VOID for null); NULL if it isn't one."""
    rows, whole = _wrapped(df, text_col, "VARIANT")
    kind = F.schema_of_variant(F.get(END, F.lit(0)))
    closed = F.schema_of_variant(F.get(END, F.lit(1))) == f"OBJECT<{END}: BIGINT>"
    return rows.select(*[f"`{c}`" for c in df.columns], F.when(
        whole & F.col("_corrupt").isNull() & closed, F.coalesce(kind, F.lit("VOID"))).alias(out))


def rfc3339_wall_clock(text: Column) -> Column:
    """Wall-clock digits of an RFC 3339 string (offset dropped, fraction cut to µs); NULL if invalid."""
    local = F.regexp_replace(text, RFC3339, "$1 $2$3")
    return F.when(text.rlike(RFC3339), local.try_cast("timestamp"))


def api_minute_time(text: Column) -> Column:
    """A ``yyyy-MM-ddTHH:mm`` local time read exactly; NULL for any other text."""
    return F.when(text.rlike(API_MINUTE),
                  F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm")))


def rfc3339_text(ts: Column) -> Column:
    """RFC 3339 text of wall-clock digits with a Z suffix (fraction only when non-zero)."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    micros = F.unix_micros(ts) % 1_000_000
    frac = F.regexp_replace(F.lpad(micros.cast("string"), 6, "0"), "0+$", "")
    return F.when(ts.isNotNull(),
                  F.concat(whole, F.when(micros != 0, F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                           F.lit("Z")))
