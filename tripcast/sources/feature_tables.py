"""Store encoded features as sparse vectors for models, or in wide format for other consumers."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from tripcast.operators.layout import Layout
from tripcast.operators.vectors import to_long, to_wide
from tripcast.sources.tables import Table


class FeatureSet(NamedTuple):
    """A DataFrame with a `features` vector column, and the layout that maps vector indices to feature names."""

    rows: DataFrame
    layout: Layout

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest feature set saved at `path`."""
        table = Table(spark, path)
        return cls(table.read(), Layout.from_records(table.notes()["layout"]))

    def save(self, path: str, batch_id: str | None = None) -> Self:
        """Publish the vectors and layout as a single version and return the saved feature set."""
        saved_df = Table(self.rows.sparkSession, path).replace(
            self.rows, batch_id, {"layout": self.layout.to_records()}
        )
        return type(self)(saved_df, self.layout)

    def save_wide(self, path: str, batch_id: str | None = None) -> None:
        """Publish a table with one column per feature."""
        Table(self.rows.sparkSession, path).replace(self.wide(), batch_id)

    def wide(self) -> DataFrame:
        """Return the features in wide format: one column per feature, with missing values filled with 0."""
        return to_wide(self.rows, self.layout)

    def long(self, *keys: str) -> DataFrame:
        """Return the features in long format: one (keys, feature, value) row per non-zero feature."""
        return to_long(self.rows, keys, self.layout)
