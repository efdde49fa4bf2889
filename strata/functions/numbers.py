"""Cleaning numeric cells on the way in."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$"
# A whole number: optional sign and digits.
INTEGER_PATTERN = r"^\s*[+-]?\d+\s*$"


def finite_or_null(x: Column) -> Column:
    """A double with NaN and both infinities turned into NULL."""
    d = x.cast("double")
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast("double")).otherwise(d)


def clean_number(x: Column, data_type: T.DataType) -> Column:
    """Parse a cell leniently: anything that is not a finite number becomes NULL.

    Text cells must look like a decimal number (``try_cast`` alone would accept
    ``NaN``, ``inf`` or ``1d``); numeric cells only lose their non-finite values.
    """
    if isinstance(data_type, T.StringType):
        parsed = F.when(x.rlike(NUMBER_PATTERN), F.trim(x).try_cast("double"))
        return finite_or_null(parsed)
    return finite_or_null(x)


def clean_integer(x: Column, data_type: T.DataType) -> Column:
    """Parse a whole-number cell leniently: anything else (or out of range) becomes NULL."""
    if isinstance(data_type, T.StringType):
        return F.when(x.rlike(INTEGER_PATTERN), F.trim(x).try_cast("long"))
    return x.try_cast("long")


def coerce_types(df, dates=(), timestamps=(), numbers=(), date_format: str | None = None,
                 timestamp_format: str | None = None, integers=()):
    """Parse text columns: times strictly, numbers leniently.

    A date or timestamp that does not parse raises an error (whatever the ANSI setting);
    a number that does not parse, or is not finite, becomes NULL. ``integers`` become
    bigint the same lenient way. Timestamps parse as wall-clock times (no time zone).
    """
    types = dict((f.name, f.dataType) for f in df.schema.fields)
    out = {}
    for c in dates:
        parsed = F.try_to_date(F.col(c), F.lit(date_format)) if date_format else F.col(c).try_cast("date")
        out[c] = F.when(F.col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"bad date in {c}: "), F.col(c).cast("string"))).cast("date"))
    for c in timestamps:
        parsed = (F.try_to_timestamp(F.col(c), F.lit(timestamp_format)) if timestamp_format
                  else F.col(c).try_cast("timestamp_ntz")).cast("timestamp_ntz")
        out[c] = F.when(F.col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
            F.raise_error(F.concat(F.lit(f"bad timestamp in {c}: "), F.col(c).cast("string"))).cast("timestamp_ntz"))
    for c in numbers:
        out[c] = clean_number(F.col(c), types[c])
    for c in integers:
        out[c] = clean_integer(F.col(c), types[c])
    return df.withColumns(out)
