"""Tests for stored tables, documents and the submission file: overwrites, upserts and crash recovery."""

from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, raise_error, when

from tests.support import to_sorted_rows, stopping
from tripcast.operators import small
from tripcast.operators.small import CardinalityError, collect_at_most, create_local_df
from tripcast.session import new_scratch_path, preferring, get_shared_dir
from tripcast.sources import files, tables
from tripcast.sources.tables import Table
from tripcast.sources.versions import load_document, publishing, save_document


def make_key_value_df(spark, *rows):
    return create_local_df(spark, rows, "k string, v int").coalesce(1)


def test_failed_write_leaves_previous_version_current(spark, output):
    table = Table(spark, output)
    first_version_df = table.replace(make_key_value_df(spark, ("a", 1)))

    with pytest.raises(PySparkException):
        table.replace(
            spark.range(100).select(
                when(col("id") == 99, raise_error("stop")).otherwise("x")
            )
        )
    assert to_sorted_rows(table.read()) == [("a", 1)]

    assert (
        to_sorted_rows(table.replace(make_key_value_df(spark, ("b", 2))))
        == to_sorted_rows(table.read())
        == [("b", 2)]
    )
    assert to_sorted_rows(first_version_df) == [("a", 1)]


def test_upsert_replaces_all_rows_for_matching_keys_only(spark, output):
    table = Table(spark, output, key=["k"])
    table.replace(make_key_value_df(spark, ("a", 1), ("a", 2), ("b", 3), (None, 4)))

    table.add(make_key_value_df(spark, ("a", 5), ("c", 6)))
    table.add(make_key_value_df(spark))
    table.add(make_key_value_df(spark, ("c", 7), ("c", 8), (None, 9)))

    assert to_sorted_rows(Table(spark, output).read()) == [
        ("a", 5),
        ("b", 3),
        ("c", 7),
        ("c", 8),
        (None, 9),
    ]


def test_additive_table_sums_layers_before_and_after_compaction(
    spark, output, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 2)
    table = Table(spark, output, key=["k"], additive=True)
    table.replace(make_key_value_df(spark, ("a", 1), ("b", 5)))

    for expected_total in (2, 3, 4):
        table.add(make_key_value_df(spark, ("a", 1)))
        assert to_sorted_rows(table.read()) == [("a", expected_total), ("b", 5)]


def test_batch_with_mismatched_schema_is_rejected(spark, output):
    table = Table(spark, output)
    table.replace(make_key_value_df(spark, ("a", 1)))

    with pytest.raises(ValueError, match="columns and types"):
        table.add(make_key_value_df(spark, ("b", 2)).withColumn("v", lit(2.5)))


def test_adding_a_named_batch_is_idempotent(spark, output):
    table = Table(spark, output)

    for batch_name in ("monday", "tuesday", "monday"):
        table.add(make_key_value_df(spark, (batch_name, 1)), batch_name)

    assert to_sorted_rows(table.read()) == [("monday", 1), ("tuesday", 1)]


def test_numbered_batches_track_only_the_latest_batch_id(spark, output):
    table = Table(spark, output)

    for batch_id in (0, 1, 1, 0):
        table.add(make_key_value_df(spark, ("a", batch_id)), batch_id)

    assert to_sorted_rows(table.read()) == [("a", 0), ("a", 1)]
    assert (table.last_number(), table.batches()) == (1, [])


def test_direct_parquet_read_of_table_root_fails_instead_of_returning_stale_rows(
    spark, output
):
    table = Table(spark, output)
    for value in (1, 2):
        table.replace(make_key_value_df(spark, ("a", value)))

    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(output)
    assert to_sorted_rows(spark.read.parquet(*table.folders())) == [("a", 2)]


def test_read_does_not_write_files_or_list_old_versions(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    table = Table(spark, output, key=["k"])
    for value in (1, 2):
        table.add(make_key_value_df(spark, ("a", value)))

    with stopping(DataFrameWriter, "parquet", after=0), stopping(
        files, "names_matching", after=0
    ):
        assert (
            to_sorted_rows(table.read())
            == to_sorted_rows(table.read_matching(make_key_value_df(spark, ("a", 0))))
            == [("a", 2)]
        )


@pytest.mark.parametrize("hint", [b"", b"1\n", b"1"])
def test_latest_version_is_found_despite_stale_or_truncated_version_hint(
    spark, output, hint
):
    for number in (1, 2, 3):
        save_document(spark, output, {"number": number})

    files.overwrite_bytes(spark, f"{output}/_versions/_recent", hint)

    assert load_document(spark, output) == {"number": 3}


def test_read_matching_prunes_files_for_small_batch_and_returns_same_rows_for_large_batch(
    spark, output, monkeypatch
):
    table = Table(spark, output, key=["k"], clustered=True)
    with preferring(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        table.replace(
            make_key_value_df(spark, *((f"é{n}", n) for n in range(400)), (None, 0))
        )
    assert table.read_matching(make_key_value_df(spark, ("absent", 0))).isEmpty()
    table.add(make_key_value_df(spark, ("é70", -1)))
    batch_df = make_key_value_df(spark, ("é7", 0), ("é70", 0), (None, 0))

    result = table.read_matching(batch_df)

    assert to_sorted_rows(result) == [("é7", 7), ("é70", -1)]
    assert [
        sum("version=1/" in path for path in df.inputFiles())
        for df in (result, table.read())
    ] == [1, 8]
    monkeypatch.setattr(small, "MAX_LOOKUP_ROWS", 1)
    assert to_sorted_rows(table.read_matching(batch_df)) == to_sorted_rows(result)


def test_deleted_key_stays_deleted_after_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LAYERS", 2)
    table = Table(spark, output, key=["k"])
    table.replace(
        make_key_value_df(spark, ("a", 0), *(("large", n) for n in range(1_000)))
    )

    table.add(make_key_value_df(spark), clearing=make_key_value_df(spark, ("a", 0)))
    table.add(make_key_value_df(spark, ("b", 1)))

    assert len(table.folders()) == 2 and to_sorted_rows(
        table.read().filter("k <> 'large'")
    ) == [("b", 1)]


@pytest.mark.parametrize("partition_by", [[], ["k"]])
def test_compaction_preserves_rows_and_batch_names(
    spark, output, monkeypatch, partition_by
):
    monkeypatch.setattr(tables, "MAX_LAYERS", 2)
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    table = Table(spark, output, key=["k"], partition_by=partition_by)

    for i, key in enumerate(["07", "b", "07", "c"]):
        table.add(make_key_value_df(spark, (key, i)), f"batch {i}")

    assert to_sorted_rows(table.read()) == [("07", 2), ("b", 1), ("c", 3)]
    assert len(table.batches()) == 4
    unused_dirs = table.unused_folders()
    input_files = table.read().inputFiles()
    assert unused_dirs and not [
        directory
        for directory in unused_dirs
        for file in input_files
        if f"{directory}/" in file
    ]


def test_uncommitted_document_is_not_visible(spark, output):
    with pytest.raises(FileNotFoundError):
        load_document(spark, output)
    save_document(spark, output, {"labels": ["é"]})

    with pytest.raises(KeyboardInterrupt), publishing(spark, output) as version:
        Path(version.folder).mkdir()
        raise KeyboardInterrupt

    assert load_document(spark, output) == {"labels": ["é"]}


def test_collect_at_most_raises_instead_of_truncating(spark):
    assert len(collect_at_most(spark.range(3), 3, "ids")) == 3
    with pytest.raises(CardinalityError):
        collect_at_most(spark.range(4), 3, "ids")


def test_scratch_paths_are_unique_and_under_shared_dir(spark):
    first_path = new_scratch_path(spark, "trial")
    second_path = new_scratch_path(spark, "trial")

    assert first_path != second_path
    assert first_path.startswith(
        spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
    )


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    cluster_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_spark)


def rankings(spark, user_ids):
    rows = (
        (user_id, rank, country)
        for rank, country in [(2, "NA"), (3, "XU "), (1, "other")]
        for user_id in user_ids
    )
    return create_local_df(spark, rows, "id string, rank int, country string")
