"""Expressions that split a CSV line and classify its fields.

Spark's CSV reader handles stray quotes leniently. Loading malformed files requires validating each line
instead, so these expressions define the accepted format exactly.
"""

import csv

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)

# Field values that are treated as null.
MISSING_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan", "None")

INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
NUMBER_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]+)?\z"

# Possessive quantifiers prevent backtracking, so matching is linear and long lines cannot overflow the stack.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def null_if_missing(field: Column) -> Column:
    """Replace missing-value tokens with null."""
    return when(~field.isin(*MISSING_TOKENS), field)


def is_well_quoted(line: Column) -> Column:
    """Check that every field either has no double quotes or is fully quoted with inner quotes doubled."""
    return ~line.contains('"') | line.rlike(
        rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
    )


def split_fields(line: Column) -> Column:
    """Split a correctly quoted line into unquoted fields. Whitespace is not trimmed."""
    raw_fields = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def split_header(line: str) -> list[str]:
    """Parse a header line into column names, stripping surrounding whitespace."""
    return [name.strip() for name in next(csv.reader([line]))]


def _unquote(field: Column) -> Column:
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).otherwise(field)
