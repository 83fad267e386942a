from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import array_join, sha2

from tastegrid.llm import decontamination, jobs
from tastegrid.llm.decontamination import Decontaminator
from tastegrid.sources.views import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    run_duckdb_sql,
    make_documents,
    generate_text,
    read_sample_table,
)
from tests.support import assert_same_rows, data_dir, get_physical_plan, rows

# Synthetic benchmark data.
QUESTION = "which of the 12 rivers of Ülmark flows north through three lakes and two deserts before spring"
ITEMS = [
    (10, QUESTION),
    (10, QUESTION),
    (9, f"Tell me: {QUESTION}"),
    (11, "Short item, four"),
    (12, "la " * 20),
    (13, "École"),
    (None, "an item without id"),
    (14, None),
    (15, "?!"),
]
TEXTS = [
    f"Before it. {QUESTION.upper()}? After it.",
    " ".join(QUESTION.split()[:12]),
    " ".join(QUESTION.split()[12:]),
    "-".join(QUESTION.split()[2:15]),
    "short",
    "item four; short item four short item four",
    "la " * 500,
    "here is an item without ID",
    f"short item four {generate_text(57)}",
    f"short item four {generate_text(58)}",
]


@pytest.fixture
def benchmark(spark):
    return local_table(spark, ITEMS, "item_id BIGINT, text STRING")


def assert_matches_sql(decontaminator, docs):
    digest = sha2(array_join("item_ids", ","), 256).alias("items_sha256")
    actual = decontaminator.scan(docs).select(
        "doc_id", "n_words", "n_hit", digest, "contaminated"
    )
    expected = run_duckdb_sql(
        jobs.BENCHMARK_OVERLAP_SQL, documents=docs, benchmark=decontaminator.benchmark
    )
    assert_same_rows(actual, expected.drop_columns("n_items"))


@pytest.mark.parametrize("part_bytes", [2**20, 100], ids=["one part", "four parts"])
def test_scan_matches_sql_on_edge_case_texts(spark, benchmark, part_bytes):
    assert_matches_sql(
        Decontaminator(benchmark, part_bytes=part_bytes),
        make_documents(spark, TEXTS + EDGE_CASE_TEXTS),
    )


def test_hash_collisions_are_resolved_by_comparing_words(spark, benchmark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "extend",
        lambda ngram_hashes, word_hashes: (ngram_hashes + word_hashes) % np.uint64(3),
    )
    assert_matches_sql(Decontaminator(benchmark), make_documents(spark, TEXTS))


def test_job_matches_sql_without_shuffle(spark):
    folder = data_dir("sf0.001")
    actual = jobs.benchmark_overlap(spark, folder)
    tables = {
        name: read_sample_table(folder, name) for name in ("documents", "benchmark")
    }
    assert_same_rows(actual, run_duckdb_sql(jobs.BENCHMARK_OVERLAP_SQL, **tables))
    assert "Exchange" not in get_physical_plan(actual)


def test_removes_contaminated_spans_or_documents(spark, benchmark):
    docs = make_documents(spark, [*TEXTS, None])
    decontaminator = Decontaminator(benchmark)
    first_row = collect_sorted_by_id(decontaminator.scan(docs))[0]
    assert (first_row.item_ids, first_row.spans) == (["10", "9"], [(2, 17)])
    cleaned_texts = [
        row.text for row in collect_sorted_by_id(decontaminator.remove_spans(docs))
    ]
    assert cleaned_texts[:8] == [
        "Before it. ? After it.",
        *TEXTS[1:3],
        "",
        "short",
        "item four; ",
        " ",
        "here is ",
    ]
    assert cleaned_texts[-1] is None
    assert [
        row.doc_id
        for row in collect_sorted_by_id(decontaminator.drop_contaminated(docs))
    ] == [1, 2, 4, 9, 10]


def test_empty_benchmark_drops_no_documents(spark, benchmark):
    docs = make_documents(spark, TEXTS)
    assert rows(Decontaminator(benchmark.limit(0)).drop_contaminated(docs)) == rows(
        docs
    )
