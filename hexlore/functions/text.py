"""Row sentences: attribute values rendered as text, and question normal forms.

A sentence names a row's cell and road class, then lists its attribute values
without column names. Values render as Spark casts them to text in a UTC
session: decimals keep their scale, timestamps print as
``yyyy-MM-dd HH:mm:ss`` plus any non-zero fraction, structs and maps as
compact JSON of their non-NULL fields, and each array element is one value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns that never describe a row: coordinates under both naming schemes,
# the cell id, the road class (named on its own) and lineage columns.
EXCLUDED = ("latitude", "longitude", "lat", "lon", "h3_index", "highway",
            "run_id", "source_file", "source_row")

# The fixed phrases of a sentence, in order.
SECTOR_PHRASE = "Within geographic sector code"
CLASS_PHRASE = "the infrastructure classification is a"
METADATA_PHRASE = ". Descriptive metadata indicates:"
NARRATIVE_SEPARATOR = " Additionally, "

# Unicode white space as a Java regex class: ASCII white space, the separator
# categories (no-break and typographic spaces, line and paragraph separators),
# the information separators U+001C-U+001F and NEXT LINE.
WHITE_SPACE = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"


def attribute_columns(schema: T.StructType, excluded=EXCLUDED) -> list[str]:
    """Columns whose values describe a row, in schema order."""
    return [f.name for f in schema.fields if f.name not in excluded]


def utc_wall_clock(ts: Column, session_tz: str) -> Column:
    """A timestamp as its UTC wall-clock time (``timestamp_ntz``), whatever the session time zone."""
    return F.convert_timezone(F.lit(session_tz), F.lit("UTC"), ts.cast("timestamp_ntz"))


def session_time_zone(df: DataFrame) -> str:
    return df.sparkSession.conf.get("spark.sql.session.timeZone")


def render_value(col: Column, dtype: T.DataType, session_tz: str = "UTC") -> Column:
    """One attribute as text, or an array of texts for arrays; NULL stays NULL."""
    if isinstance(dtype, T.TimestampType):
        return utc_wall_clock(col, session_tz).cast("string")
    if isinstance(dtype, (T.StructType, T.MapType)):
        return F.to_json(col)
    if isinstance(dtype, T.ArrayType):
        if isinstance(dtype.elementType, (T.StructType, T.MapType, T.ArrayType)):
            return F.transform(col, lambda e: F.to_json(e))
        return col.cast("array<string>")
    if isinstance(dtype, T.BinaryType):
        return F.base64(col)
    return col.cast("string")


def join_attributes(df: DataFrame, columns: list[str] | None = None, sep: str = ", ") -> Column:
    """Non-NULL attribute values joined by ``sep``; empty text when there are none."""
    names = columns if columns is not None else attribute_columns(df.schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    tz = session_time_zone(df)
    parts = [render_value(F.col(n), types[n], tz) for n in names]
    if not parts:
        return F.lit("")
    return F.concat_ws(sep, *parts)


def describe_row(df: DataFrame, columns: list[str] | None = None, cell: str = "h3_index",
                 road: str = "highway") -> Column:
    """The sentence of a row: cell, road class and attribute values, NULL parts skipped."""
    return F.concat_ws(" ", F.lit(SECTOR_PHRASE), F.col(cell), F.lit(CLASS_PHRASE), F.col(road),
                       F.lit(METADATA_PHRASE), join_attributes(df, columns))


def normal_form(text: Column) -> Column:
    """Lower-cased text with each run of white space made one space, trimmed."""
    return F.trim(F.regexp_replace(F.lower(text), WHITE_SPACE + "+", " "))


def only_white_space(text: Column) -> Column:
    return F.regexp_like(text, F.lit("^" + WHITE_SPACE + "+$"))
