from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import StorageLevel
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error, when

from tastegrid.jobs import exploring
from tastegrid.sources import filesystem
from tastegrid.sources.store import KeyedTable, StoredTable
from tastegrid.sources.tables import read_table
from tastegrid.sources.views import cached, local_table, run_sql
from tastegrid.workspace import checkpoint, output_folder, shared_folder
from tests.support import get_physical_plan, rows


def test_failed_write_leaves_previous_version_readable(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace(spark.range(1))
    with pytest.raises(PySparkException):
        table.replace(
            spark.range(4).select(
                when(col("id") < 3, col("id")).otherwise(raise_error("stop"))
            )
        )
    assert rows(table.read()) == [(0,)]
    table.replace(table.read().withColumn("id", col("id") + 7))
    assert rows(table.read()) == [(7,)]
    assert Path(table.versions.superseded()[0]).name == "00000001-full"


def test_labelled_writes_are_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    table.replace_once("start", lambda: spark.range(1))
    table.replace_once("start", lambda: pytest.fail("computed twice"))
    for label in ("a", "b", "a"):
        table.append(spark.range(1), label)
    assert table.read().count() == 3
    with pytest.raises(ValueError, match="label"):
        table.append(spark.range(1), "../elsewhere")


def test_reading_missing_table_raises_unless_schema_is_provided(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, str(tmp_path)).read()
    assert StoredTable(spark, str(tmp_path), spark.range(0).schema).read().isEmpty()


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path):
    schema = "key INT, value STRING"
    table, expected = KeyedTable(spark, str(tmp_path), schema, ["key"], max_parts=2), {}
    for changes in (
        {1: "a", 2: "b", 3: "c"},
        {1: "d", 2: None, 9: None},
        {4: "e"},
        {2: "f", 3: None, 4: "g"},
    ):
        table.upsert(
            local_table(spark, changes.items(), schema),
            delete_where=col("value").isNull(),
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert sorted(rows(table.read())) == sorted(expected.items())
    assert list(tmp_path.glob("*-full"))
    assert sorted(rows(KeyedTable.open(spark, str(tmp_path)).read())) == sorted(
        expected.items()
    )


def test_read_table_rejects_missing_columns_and_wrong_types(spark, ratings, tmp_path):
    ratings.drop("rating").write.parquet(f"{tmp_path}/short/ratings.parquet")
    with pytest.raises(ValueError, match="lacks the columns"):
        read_table(spark, f"{tmp_path}/short", "ratings")
    ratings.withColumn("user_id", col("user_id").cast("string")).write.parquet(
        f"{tmp_path}/text/ratings.parquet"
    )
    with pytest.raises(TypeError, match="user_id must be of type bigint"):
        read_table(spark, f"{tmp_path}/text", "ratings")


def test_scans_use_predicate_pushdown_and_column_pruning(spark, odd_dir):
    assert "EqualTo(user_id,10)" in get_physical_plan(
        exploring.user_rows(spark, odd_dir)
    )
    plan = get_physical_plan(exploring.liked_item_count(spark, odd_dir))
    assert "GreaterThan(rating,4.0)" in plan
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in plan


def test_nested_cached_context_unpersists_only_on_outer_exit(spark):
    with cached(spark.range(3)) as outer_df:
        with cached(outer_df) as inner_df:
            assert rows(inner_df) == [(0,), (1,), (2,)]
        assert outer_df.storageLevel != StorageLevel.NONE
    assert outer_df.storageLevel == StorageLevel.NONE


def test_run_sql_replaces_views_and_binds_parameters(spark):
    for size in (3, 5):
        result = run_sql(
            spark,
            "SELECT count(*) FROM numbers WHERE id >= :low",
            {"numbers": spark.range(size)},
            low=1,
        )
        assert rows(result) == [(size - 1,)]


def test_write_json_does_not_overwrite_existing_file(spark, tmp_path):
    filesystem.write_json(spark, f"{tmp_path}/a.json", {"title": "Été"})
    with pytest.raises(FileExistsError):
        filesystem.write_json(spark, f"{tmp_path}/a.json", {})
    assert filesystem.read_json(spark, f"{tmp_path}/a.json") == {"title": "Été"}


def test_checkpoints_and_outputs_use_configured_checkpoint_dir(
    spark, configure, tmp_path
):
    configure(
        {
            "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false",
            "spark.checkpoint.dir": str(tmp_path),
        }
    )
    checkpoint(spark.range(3))
    assert list(tmp_path.rglob("part-*"))
    assert str(tmp_path) in output_folder(spark)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
