from __future__ import annotations

import pytest

import corpus_pipeline
from tastegrid.llm import jobs
from tastegrid.llm.simhash import near_duplicate_groups
from tastegrid.llm.tables import read_corpus_table
from tastegrid.workspace import checkpoint_as_parquet
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_edge_case_documents,
    with_clashing_columns,
)
from tests.support import data_dir, rows

STAGES = dict(corpus_pipeline.STAGES)


def ids(df):
    return {row.doc_id for row in df.select("doc_id").collect()}


def test_each_stage_consumes_previous_stage_output(spark):
    folder = data_dir("sf0.01")
    tables = [read_corpus_table(spark, folder, "documents")]
    for stage in STAGES.values():
        tables.append(checkpoint_as_parquet(stage(spark, tables[-1], folder)))
    raw, non_toxic, deduplicated, decontaminated, mixed, sharded = tables

    assert (
        ids(non_toxic)
        == ids(jobs.toxicity_scores(spark, folder).filter("predicted = 0"))
        < ids(raw)
    )
    assert (
        ids(deduplicated)
        == ids(near_duplicate_groups(non_toxic).filter("doc_id = component_id"))
        < ids(non_toxic)
    )
    contaminated_ids = ids(jobs.benchmark_overlap(spark, folder).filter("contaminated"))
    assert (
        ids(decontaminated) == ids(deduplicated) - contaminated_ids < ids(deduplicated)
    )
    assert ids(mixed) < ids(decontaminated)
    assert len(ids(mixed)) == pytest.approx(len(ids(decontaminated)) / 2, rel=0.15)
    assert collect_sorted_by_id(sharded.drop("shard", "slot")) == collect_sorted_by_id(
        raw.join(mixed, "doc_id", "left_semi")
    )
    assert collect_sorted_by_id(
        corpus_pipeline.run_pipeline(spark, folder)
    ) == collect_sorted_by_id(sharded)


@pytest.mark.parametrize("name", STAGES)
def test_stages_pass_through_edge_case_rows_and_extra_columns(spark, name):
    docs = with_clashing_columns(
        make_edge_case_documents(spark),
        "score",
        "fingerprint",
        "contaminated",
        "topic",
        "n_tokens",
    )
    added_columns = ["shard", "slot"] if name == "sharding" else []
    actual = STAGES[name](spark, docs, data_dir("sf0.001"))
    assert actual.columns == docs.columns + added_columns
    assert (
        set()
        < set(map(str, rows(actual.drop(*added_columns))))
        <= set(map(str, rows(docs)))
    )
    assert (
        checkpoint_as_parquet(
            STAGES[name](spark, docs.limit(0), data_dir("sf0.001"))
        ).collect()
        == []
    )
