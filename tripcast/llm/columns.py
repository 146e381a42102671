"""Text column expressions, and helpers that add their results to a DataFrame using collision-free temporary names."""

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    size,
    split,
    struct,
)

# Disjoint regex character classes. Lowercase a-z, the space and the catch-all class are counted separately.
_CHARACTER_CLASS_PATTERNS = {
    "other_letters": r"\p{L}\p{M}&&[^\p{Lu}]",
    "capitals": r"\p{Lu}",
    "digits": r"\p{N}",
    "breaks": r"\x09-\x0D",
    "punctuation": r""".,;:'"()\-""",
    "exclamations": "!?",
    "symbols": r"#*$%\&|<>",
}
CHARACTER_CLASSES = ("plain_letters", "spaces", *_CHARACTER_CLASS_PATTERNS, "others")


def sanitized_text() -> Column:
    """Return the `text` column with nulls as empty strings and malformed UTF-8 as replacement characters."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Spark would re-evaluate it per element inside an array lambda."""
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: func(acc))


def make_struct(**fields: Column) -> Column:
    """Build a struct with one field per keyword argument."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def parse_text(text: Column) -> Column:
    """Parse text into a struct of its `words`, non-blank `lines` and character `classes`.

    Words are split on ASCII whitespace, and `classes` counts the code points in each of `CHARACTER_CLASSES`.
    """

    def build_struct(text: Column, tokens: Column, remainder: Column) -> Column:
        class_counts = {
            name: length(remainder)
            - length(regexp_replace(remainder, f"[{pattern}]+", ""))
            for name, pattern in _CHARACTER_CLASS_PATTERNS.items()
        }
        combined_pattern = "".join(
            f"[{pattern}]" for pattern in _CHARACTER_CLASS_PATTERNS.values()
        )
        others = length(regexp_replace(remainder, f"[{combined_pattern}]+", ""))
        spaces = size(tokens) - 1 - class_counts["breaks"]
        plain_letters = octet_length(text) - octet_length(remainder) - spaces
        return make_struct(
            words=F.filter(tokens, lambda token: octet_length(token) > 0),
            lines=F.filter(split(text, "\n"), lambda line: line.rlike(r"\S")),
            classes=make_struct(
                plain_letters=plain_letters,
                spaces=spaces,
                **class_counts,
                others=others,
            ),
        )

    # Strip a-z and spaces in one pass, since they dominate most text, and count the other classes in the remainder.
    # Java matches a character class that lists its characters much faster than one that uses a range.
    def scan(text: Column) -> Column:
        tokens = split(regexp_replace(text, "[\t\n\x0b\x0c\r]", " "), " ")
        remainder = regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
        return bind_once(
            make_struct(pieces=tokens, rest=remainder),
            lambda x: build_struct(text, x.pieces, x.rest),
        )

    return bind_once(text, scan)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add each field of `struct_col` to `df` as a top-level column.

    The struct is passed through a generator (`explode`) so that the optimizer cannot inline it into every
    downstream filter or expression that references one of its fields.
    """
    temp_name = unique_column_name(df, "_fields")
    exploded_df = df.withColumn(temp_name, explode(array(struct_col)))
    new_columns = {
        field: col(temp_name)[field]
        for field in exploded_df.schema[temp_name].dataType.names
    }
    return exploded_df.withColumns(new_columns).drop(temp_name)
