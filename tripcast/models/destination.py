"""The destination model: boosted trees and their scoring metadata, persisted as a single artifact."""

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from typing import Any, NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tripcast.models.boosting import Booster
from tripcast.models.forest import NO_SPLIT, Forest
from tripcast.models.inference import predict
from tripcast.models.labels import TOP_K, encode_label, fit_labels, top_destinations
from tripcast.models.splitting import FitSpec, Regularisation
from tripcast.operators.layout import Layout
from tripcast.sources import files
from tripcast.sources.versions import Version, current_version, publishing

NODE_SCHEMA = "cell bigint, country string, round_no int, node int, feature string, threshold double, leaf_value double"


class Parameters(NamedTuple):
    """Tunable hyperparameters, in alphabetical order. The defaults are used for routine retraining."""

    learning_rate: float = 0.3
    max_depth: int = 4
    n_estimators: int = 25

    def as_fit(
        self, held_out: int | None = None, positions: Sequence[int] | None = None
    ) -> FitSpec:
        """Convert these hyperparameters to a `FitSpec` for `Booster`."""
        return FitSpec(
            self.max_depth,
            self.learning_rate,
            held_out,
            None if positions is None else tuple(positions),
        )


@dataclass(frozen=True)
class DestinationModel:
    """A trained forest with its feature vector layout and class labels."""

    forest: Forest
    layout: Layout
    labels: list[str]
    parameters: Parameters
    regularisation: Regularisation = Regularisation()

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        layout: Layout,
        parameters: Parameters = Parameters(),
        regularisation: Regularisation = Regularisation(),
    ) -> Self:
        """Train on rows of (id, country_destination, features). Every distinct label becomes a class, however rare."""
        labels = fit_labels(df)
        encoded_df = df.withColumn("label", encode_label(labels))
        with Booster(
            encoded_df, len(labels), len(layout), [parameters.as_fit()], regularisation
        ) as booster:
            [forest] = booster.grow_to(parameters.n_estimators)
        return cls(forest, layout, labels, parameters, regularisation)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version saved at `path`."""
        version = current_version(spark, path)
        [forest], manifest = read_forests(spark, version), version.manifest
        settings = Parameters(**manifest["parameters"]), Regularisation(
            **manifest["regularisation"]
        )
        return cls(
            forest,
            Layout.from_records(manifest["layout"]),
            manifest["labels"],
            *settings,
        )

    def save(self, spark: SparkSession, path: str, run: str | None = None) -> None:
        """Publish trees, parameters, vocabulary and labels as one version. `run` identifies the training data."""
        write_forests(
            spark,
            path,
            [self.forest],
            run=run,
            parameters=self.parameters._asdict(),
            regularisation=asdict(self.regularisation),
            labels=self.labels,
            layout=self.layout.to_records(),
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace the `features` column, which must use this model's layout, with class `probabilities`."""
        return predict(df, self.forest)

    def rank(self, df: DataFrame, k: int = TOP_K) -> DataFrame:
        """Replace `features` with (rank, country, probability) rows for the top `k` destinations."""
        return top_destinations(self.predict(df), self.labels, k)

    def split_statistics(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's split count and share of the total gain, indexed by vector position."""
        is_split = self.forest.feature != NO_SPLIT
        split_features = self.forest.feature[is_split]
        n_features = len(self.layout)
        gains = np.bincount(split_features, self.forest.gain[is_split], n_features)
        return np.bincount(split_features, minlength=n_features), gains / (
            gains.sum() or 1.0
        )

    def nodes(self) -> Iterator[tuple]:
        """Yield a `NODE_SCHEMA` row per node. The root is 1; node n has children 2n and 2n + 1 (above the threshold)."""
        forest = self.forest
        feature_names = self.layout.names
        for flat_index, index in enumerate(np.ndindex(forest.feature.shape)):
            round_index, class_index, node = index
            if (
                node == 0
                or forest.feature[round_index, class_index, (node - 1) // 2] != NO_SPLIT
            ):
                node_key = (
                    flat_index,
                    self.labels[class_index],
                    round_index + 1,
                    node + 1,
                )
                if forest.feature[index] == NO_SPLIT:
                    yield *node_key, None, None, float(forest.value[index])
                else:
                    yield *node_key, feature_names[forest.feature[index]], float(
                        forest.threshold[index]
                    ), None


def write_forests(
    spark: SparkSession, path: str, forests: Sequence[Forest], **metadata: Any
) -> None:
    """Publish forests as one Parquet file with a row per node, storing their shapes and `metadata` in the manifest."""
    nodes = {
        name: np.concatenate([getattr(forest, name).ravel() for forest in forests])
        for name in Forest._fields
    }
    buffer = pa.BufferOutputStream()
    pq.write_table(pa.table(nodes), buffer, compression="zstd")
    with publishing(spark, path) as version:
        files.write_bytes(
            spark, f"{version.folder}/nodes.parquet", buffer.getvalue().to_pybytes()
        )
        version.manifest.update(
            metadata, shapes=[forest.feature.shape for forest in forests]
        )


def read_forests(spark: SparkSession, version: Version) -> list[Forest]:
    """Read the forests from a version published by `write_forests`."""
    nodes = pq.read_table(
        pa.BufferReader(files.read_bytes(spark, f"{version.folder}/nodes.parquet"))
    )
    forests, offset = [], 0
    for shape in version.manifest["shapes"]:
        forest_nodes = nodes.slice(offset, np.prod(shape))
        forests.append(
            Forest._make(
                forest_nodes[name].to_numpy().reshape(shape) for name in Forest._fields
            )
        )
        offset += len(forest_nodes)
    return forests
