from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from tastegrid.llm import jobs
from tastegrid.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_table,
)
from tests.support import data_dir, get_physical_plan


def size(text):
    return len((text or "").encode()) + 1


def assert_balanced(assigned_rows, n_shards):
    sizes = [size(row.text) for row in assigned_rows]
    for shard in range(n_shards):
        shard_rows = [row for row in assigned_rows if row.shard == shard]
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        assert abs(
            sum(size(row.text) for row in shard_rows) - sum(sizes) / n_shards
        ) <= max(sizes)


def test_shard_assignment_matches_global_cumulative_sum(spark):
    docs = make_documents(
        spark, [None, *(generate_text(i % 50 + 3, i) + "é" for i in range(3_000))]
    )
    sorted_rows = docs.orderBy(xxhash64("text")).collect()
    total_bytes = sum(size(row.text) for row in sorted_rows)
    offset = 0
    row_counts = Counter()
    expected = []
    for row in sorted_rows:
        shard = int((offset + size(row.text) / 2) * 3 / total_bytes)
        expected.append((*row, shard, row_counts[shard]))
        offset, row_counts[shard] = offset + size(row.text), row_counts[shard] + 1
    assert collect_sorted_by_id(assign_shards(docs.repartition(7), 3)) == sorted(
        expected
    )


def test_hot_key_is_split_across_shards_and_small_groups_are_colocated(spark):
    texts = (
        ["the same text"] * 3_000
        + [generate_text(8, i % 300) for i in range(1_500)]
        + [generate_text(150)]
    )
    sharded = assign_shards(make_documents(spark, texts), 8, task_bytes=10_000)
    assert get_physical_plan(sharded).count("+- Exchange") == 1
    assigned_rows = sharded.withColumn("task", spark_partition_id()).collect()
    assert_balanced(assigned_rows, 8)
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assigned_rows}
    )
    assert [text for text, n_shards in shards_per_text.items() if n_shards > 1] == [
        "the same text"
    ]
    assert max(Counter(row.task for row in assigned_rows).values()) < 1_000


def test_shard_files_are_written_in_slot_order(spark, tmp_path):
    docs = make_documents(spark, [generate_text(20, i) for i in range(200)])
    written_rows = write_shards(assign_shards(docs, 3), f"{tmp_path}/shards").collect()
    assert sorted(row[:2] for row in written_rows) == collect_sorted_by_id(docs)
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        slots = [
            slot
            for file in files
            for slot in pq.ParquetFile(file).read()["slot"].to_pylist()
        ]
        assert slots == list(range(sum(row.shard == shard for row in written_rows)))


def test_handles_single_shard_and_more_shards_than_rows(spark):
    assert_balanced(assign_shards(make_documents(spark, ["a", "b"]), 1).collect(), 1)
    assert_balanced(assign_shards(make_documents(spark, ["a", "b"]), 8).collect(), 8)
    with pytest.raises(ValueError, match="number of shards"):
        assign_shards(make_documents(spark, ["a"]), 0)


def test_job_returns_metadata_for_every_document(spark):
    folder = data_dir("sf0.001")
    texts = sorted(
        (row["doc_id"], row["text"])
        for row in read_sample_table(folder, "documents").to_pylist()
    )
    manifest = collect_sorted_by_id(jobs.byte_shards(spark, folder))
    assert [row[:4] for row in manifest] == [
        (doc_id, size(text), zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts
    ]
    assert {(row.shard, row.grown_shard) for row in manifest} == {
        (shard, None) for shard in range(8)
    }
