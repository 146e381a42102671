"""Write intermediate tables to the cluster's shared storage to truncate lineage and survive executor loss."""

from pyspark.sql import DataFrame, SparkSession

from tripcast.session import new_scratch_path, preferring
from tripcast.sources import files

# Upstream shuffle files are not read again once a table is written, so clean them up without waiting for GC.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` to scratch storage and read it back. The files are kept because a lazy result depends on them."""
    return _write(df, new_scratch_path(df.sparkSession, purpose))


class Scratch:
    """Context manager for temporary tables. On exit, it deletes only the directories that it created."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._purpose = spark, purpose
        self._made: list[str] = []

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_) -> None:
        for path in self._made:
            files.delete_directory(self._spark, path)

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize `df` as a temporary table and return a DataFrame that reads it."""
        self._made.append(new_scratch_path(self._spark, self._purpose))
        return _write(df, self._made[-1])


def _write(df: DataFrame, path: str) -> DataFrame:
    with preferring(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
