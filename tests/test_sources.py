from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest

from stayfold.errors import (
    DataQualityError,
    MissingTableError,
    OutOfOrderError,
    StayfoldError,
)
from stayfold.quality.checks import verify_wide_table
from stayfold.sources import tables
from stayfold.sources.exports import export_csv
from stayfold.sources.scratch import materialize, get_shared_dir, short_lived_results
from stayfold.sources.tables import Table
from tests.support import assert_same_rows, get_physical_plan, values


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    Table(spark, str(tmp_path)).publish(spark.range(3))
    failing_df = spark.range(100).selectExpr(
        "if(id = 99, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        Table(spark, str(tmp_path)).publish(failing_df)

    table = Table(spark, str(tmp_path))
    assert table.read().count() == 3
    table.publish(spark.range(5))
    assert table.read().count() == 5


def test_failed_audit_prevents_publish(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    audit = partial(verify_wide_table, bookings=spark.range(3))
    table.publish(spark.range(3), audit)
    with pytest.raises(DataQualityError, match="4 rows for 3 bookings"):
        table.publish(spark.range(4), audit)
    assert table.read().count() == 3


def test_directory_without_commit_marker_is_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(3), step=1)
    table.append(spark.range(4), step=2)
    next(tmp_path.glob("*_2/_PUBLISHED")).unlink()
    assert (table.last_step(), table.read().count()) == (1, 3)
    table.append(spark.range(4), step=2)
    assert table.read().count() == 7


def test_append_is_idempotent_and_earlier_steps_stay_readable(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    for step in (-1, 0, 0, 5, -1):
        table.append(spark.sql(f"SELECT {step} AS step"), step)
    assert values(table.read(), "step") == [(-1,), (0,), (5,)]
    assert values(table.read(as_of=3), "step") == [(-1,), (0,)]
    assert values(table.read_step(5), "step") == [(5,)]


@pytest.mark.parametrize(
    "rewrite_bytes", [tables.REWRITE_BYTES, 0], ids=["small", "large"]
)
def test_upserts_replace_rows_by_key(
    spark, tmp_path, configure, monkeypatch, rewrite_bytes
):
    configure(tables.REWRITE_BYTES_SETTING, rewrite_bytes)
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    expected = {}
    for step, changes in enumerate(
        [{1: "a", None: "a"}, {2: "b"}, {2: None, None: "c"}, {1: "d"}]
    ):
        table = Table(spark, str(tmp_path), ["key"])
        table.upsert(
            spark.createDataFrame(changes.items(), "key int, value string"), step
        )
        expected |= changes
        assert dict(table.read().collect()) == expected and table.read().count() == len(
            expected
        )

    commit_types = [path.name.split("_")[1] for path in sorted(tmp_path.iterdir())]
    types_with_compaction = ["full", "changed", "changed", "full", "changed"]
    assert commit_types == (["full"] * 4 if rewrite_bytes else types_with_compaction)
    assert len(table.superseded_folders()) == 3


def test_skipped_step_is_not_treated_as_committed(spark, tmp_path):
    table = Table(spark, str(tmp_path))
    table.append(spark.range(1), step=3)
    assert table.holds(3) and not table.holds(1)
    with pytest.raises(OutOfOrderError, match="lacks step 1"):
        table.append(spark.range(1), step=1)


@pytest.mark.parametrize("fold_at_once", [False, True])
def test_single_key_batch_reads_and_rewrites_only_its_partition(
    spark, tmp_path, configure, monkeypatch, fold_at_once
):
    configure(tables.PARTITION_BYTES_SETTING, 50_000)
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 2)
    table = Table(spark, str(tmp_path), ["key"], fold_at_once)
    table.upsert(
        spark.range(20_000).selectExpr("id AS key", "xxhash64(id) AS value"), 0
    )
    table.upsert(spark.sql("SELECT bigint(NULL) AS key, 0L AS value"), 1)
    files_before = set(tmp_path.rglob("*.parquet"))
    for step in (2, 3, 4):
        table.upsert(
            spark.sql(f"SELECT 7L AS key, {step}L AS value").filter(f"{step} < 4"), step
        )

    def get_partitions(files) -> set[str]:
        return {Path(file).parent.name for file in files}

    key_partitions = get_partitions(
        table.read(keys_of=spark.sql("SELECT 7 AS key")).inputFiles()
    )
    assert (
        len(key_partitions) == 1 and len(get_partitions(table.read().inputFiles())) >= 4
    )
    assert (
        get_partitions(set(tmp_path.rglob("*.parquet")) - files_before)
        == key_partitions
    )
    assert list(tmp_path.glob("*_folded_3")) and table.read().count() == 20_001
    assert values(table.read().filter("nvl(key, 7) = 7"), "key", "value") == [
        (None, 0),
        (7, 3),
    ]
    assert values(table.read(as_of=2).filter("key = 7"), "value") == [(2,)]
    active_paths = "".join(table.read().inputFiles())
    assert not any(
        Path(folder).name in active_paths for folder in table.superseded_folders()
    )


def test_append_new_deduplicates_keys_in_partitioned_table(spark, tmp_path, configure):
    configure(tables.PARTITION_BYTES_SETTING, 2_000)
    table = Table(spark, str(tmp_path), ["id"])
    for step, (start, end) in enumerate([(0, 2000), (1500, 2500), (0, 10), (5, 5)]):
        table.append_new(spark.range(start, end).union(spark.range(start, end)), step)
    assert values(table.read(), "id") == [(n,) for n in range(2500)]
    assert list(tmp_path.glob("*/key_partition=1"))


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(MissingTableError):
        Table(spark, str(tmp_path / "nothing")).read()


def test_csv_export_round_trips_losslessly(spark, tmp_path):
    # Synthetic labels covering values that CSV round trips commonly corrupt.
    labels = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\slash\\",
        "\\N",
        "null",
    ]
    labels += ["two\nlines", "a\r\nb", "\ttab", "#hash", "霧見浜 🏡", "label"]
    schema = "label string, b string, n int"
    df = spark.createDataFrame([(text, text, 1) for text in labels], schema)
    export_csv(df.limit(1), str(tmp_path), "labels")
    assert_same_rows(export_csv(df, str(tmp_path), "labels"), df)
    assert (
        next(tmp_path.glob("labels/000002/*.csv")).read_text().startswith("label,b,n\n")
    )


def test_materialize_writes_under_session_checkpoint_dir(spark):
    (file,) = materialize(spark.range(0, 3, numPartitions=1), "numbers").inputFiles()
    assert Path(file.removeprefix("file://")).is_relative_to(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_short_lived_results_deletes_only_files_created_in_scope(spark):
    retained_df = materialize(spark.range(3), "numbers")
    with short_lived_results(spark):
        (file,) = materialize(retained_df.coalesce(1), "numbers").inputFiles()
    assert not Path(file.removeprefix("file://")).exists() and retained_df.count() == 3


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = Mock()
    cluster_session.conf.get.return_value = None
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.sparkContext.master = "yarn"
    with pytest.raises(StayfoldError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)


def test_pending_upserts_and_downstream_group_by_share_one_shuffle(
    spark, tmp_path, configure
):
    configure(tables.REWRITE_BYTES_SETTING, 0)
    table = Table(spark, str(tmp_path), ["key", "part"])
    for step in range(3):
        columns = ("nullif(id DIV 2, 2) AS key", "id % 2 AS part", f"{step} AS value")
        table.upsert(spark.range(3 * step, 3 * step + 7).selectExpr(*columns), step)
    df = table.read(by_key=True)
    assert get_physical_plan(df.groupBy("key").count()).count("Exchange") == 1
    assert_same_rows(df, table.read())


def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, tmp_path, configure
):
    table = Table(spark, str(tmp_path))
    df = spark.range(0, 3, numPartitions=1)
    assert table.publish(df).inputFiles()[0].endswith(".zstd.parquet")
    configure("spark.sql.parquet.compression.codec", "snappy")
    assert table.publish(df).inputFiles()[0].endswith(".snappy.parquet")
