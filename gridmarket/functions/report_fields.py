"""Field expressions for market report lines.

A report line is comma-separated; fields may be double-quoted and then may
contain commas, with ``""`` standing for one quote. Typed values must match
their written form exactly; anything else is a bad value, never a silent null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One field: text without commas and quotes, and quoted parts that may hold
# both. A quote that is never closed is an ordinary character.
_FIELD = r'(?:[^,"]++|"[^"]*+"|"(?=[^"]*$))*+'
_TIMESTAMP_TEXT = r"^\d{4}/\d{2}/\d{2} \d{2}:\d{2}:\d{2}$"
_INTEGER_TEXT = r"^[+-]?\d+$"
_NUMBER_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.regexp_replace(field, r'^"', ""), r'"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quotes removed."""
    line = strip_line_end(line)
    quoted = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(f",({_FIELD})"), F.lit(1))
    return F.when(line.contains('"'), F.transform(quoted, unquote)).otherwise(F.split(line, ",", -1))


def first_fields(line: Column, n: int) -> Column:
    """The first ``n`` fields, without splitting the rest of the line; null if there are fewer."""
    line = strip_line_end(line)
    start = F.call_function("substring_index", line, F.lit(","), F.lit(n))
    quoted = split_fields(F.regexp_substr(line, F.lit(f"^{_FIELD}(?:,{_FIELD}){{{n - 1}}}")))
    fields = F.when(start.contains('"'), quoted).otherwise(F.split(start, ",", -1))
    return F.when(F.size(fields) == n, fields)


def has_tag(line: Column, tag: str) -> Column:
    """Whether the first field is ``tag``; the test on its start can skip stored blocks of lines."""
    return (line.startswith(tag) | line.startswith(f'"{tag}"')) & line.rlike(f'^"?{tag}"?\\r?(?:,|$)')


def empty_to_null(value: Column) -> Column:
    return F.when(value != "", value)


def parse_report_timestamp(text: Column) -> Column:
    """``YYYY/MM/DD HH:MM:SS`` as a zone-less timestamp; null unless a real time."""
    ok = text.rlike(_TIMESTAMP_TEXT)
    parts = [F.substring(text, start, length).cast("int") for start, length in
             ((1, 4), (6, 2), (9, 2), (12, 2), (15, 2))]
    seconds = F.substring(text, 18, 2).cast("int")
    made = F.try_make_timestamp_ntz(*parts, seconds.cast("decimal(8,6)"))
    return F.when(ok & (seconds < 60), made)


def parse_report_integer(text: Column, type_name: str) -> Column:
    return F.when(text.rlike(_INTEGER_TEXT), text.try_cast(type_name))


def parse_report_number(text: Column) -> Column:
    return F.when(text.rlike(_NUMBER_TEXT), text.try_cast("double"))


def parse_timestamp_column(df: DataFrame, name: str) -> DataFrame:
    """Turn a ``YYYY/MM/DD HH:MM:SS`` text column into zone-less timestamps.

    A column that already holds timestamps passes through unchanged; nulls
    stay null. Text that is not a real time (wrong layout, hour 24, day 31 of
    a 30-day month) fails the job with the offending value instead of
    becoming null.
    """
    field = df.schema[name].dataType
    if isinstance(field, (T.TimestampNTZType, T.TimestampType)):
        return df.withColumn(name, F.col(name).cast("timestamp_ntz"))
    text = F.col(name).cast("string")
    parsed = parse_report_timestamp(text)
    checked = F.when(text.isNull(), F.lit(None).cast("timestamp_ntz")).when(
        parsed.isNull(), F.raise_error(F.concat(F.lit("unparseable timestamp: "), text)).cast("timestamp_ntz")
    ).otherwise(parsed)
    return df.withColumn(name, checked)
