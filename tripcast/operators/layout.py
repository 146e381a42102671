"""The feature layout: an ordered list that maps feature vector positions to features."""

from collections.abc import Collection, Iterable, Iterator, Mapping
from typing import NamedTuple, Self

from pyspark.sql import Column, DataFrame, SparkSession

from tripcast.functions.values import array_literal
from tripcast.operators.small import collect_at_most, create_local_df
from tripcast.operators.vocabulary import with_feature_names
from tripcast.sources.versions import load_document, save_document

NUMBER, FLAG, COUNT = "number", "flag", "count"

# A layout becomes part of a schema or a model. Higher cardinality means an id column was treated as categorical.
MAX_FEATURES = 200_000


class Feature(NamedTuple):
    """A single feature: a passthrough numeric column, or a flag, count or amount for one value of a column.

    `bounds` records the valid range of a numeric feature, so that scoring applies the same cleaning as training.
    """

    name: str
    kind: str
    column: str
    value: str | None = None
    bounds: list[float] | None = None


class Layout:
    """An ordered list of features, fitted once and saved so that new rows are encoded like the training data."""

    def __init__(self, features: Iterable[Feature]):
        self.features = tuple(features)

    @classmethod
    def fit(cls, pairs: DataFrame, kind_by_column: Mapping[str, str]) -> Self:
        """Fit one feature per distinct (column_name, value) pair, in sorted order, using its column's kind."""
        named_pairs = collect_at_most(
            with_feature_names(pairs), MAX_FEATURES, "category values"
        )
        named_pairs.sort(key=lambda row: (row.column_name, row.value))
        return cls(
            Feature(
                row.name, kind_by_column[row.column_name], row.column_name, row.value
            )
            for row in named_pairs
        )

    @classmethod
    def from_records(cls, records: Iterable[dict]) -> Self:
        """Build a layout from the output of `to_records`."""
        return cls(Feature(**record) for record in records)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest layout saved at `path`."""
        return cls.from_records(load_document(spark, path)["features"])

    def __iter__(self) -> Iterator[Feature]:
        return iter(self.features)

    def __len__(self) -> int:
        return len(self.features)

    @property
    def names(self) -> list[str]:
        """The feature names in position order."""
        return [feature.name for feature in self]

    def with_numbers(self, columns: Iterable[str]) -> Self:
        """Return a new layout with `columns` prepended as passthrough numeric features."""
        return type(self)([*(Feature(name, NUMBER, name) for name in columns), *self])

    def positions_of(self, columns: Collection[str]) -> list[int]:
        """Return the positions of the features derived from the given source columns."""
        return [
            position
            for position, feature in enumerate(self)
            if feature.column in columns
        ]

    def name_at(self, position: Column) -> Column:
        """Return an expression that looks up the feature name at `position`."""
        return array_literal(self.names, "string")[position]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one (position, column_name, value) row per feature."""
        rows = (
            (position, feature.column, feature.value)
            for position, feature in enumerate(self)
        )
        return create_local_df(
            spark, rows, "position int, column_name string, value string"
        )

    def to_records(self) -> list[dict]:
        """Return the features as JSON-serializable dicts."""
        return [feature._asdict() for feature in self]

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the layout as a document at `path`."""
        save_document(spark, path, {"features": self.to_records()})
