"""Tests for the toxicity and quality classifiers. All toxic terms and low-quality texts are synthetic."""

from __future__ import annotations

import random
import shutil
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import desc

from tastegrid.llm import jobs
from tastegrid.llm.examples import sample_labelled_texts
from tastegrid.llm.model_files import load_classifier, save_classifier
from tastegrid.llm.quality_classifier import Booster, fit_quality
from tastegrid.llm.text_statistics import document_statistics
from tastegrid.llm.toxicity import Ftrl, drop_toxic, fit_toxicity
from tastegrid.llm.words import Words
from tastegrid.sources.views import local_table
from tests.llm.corpus import (
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_table,
)
from tests.support import data_dir, rows


def make_labels(spark, labels, label_col="toxic"):
    return local_table(spark, enumerate(labels), f"doc_id BIGINT, {label_col} INT")


def scores(spark, model, texts):
    return np.array(
        [
            row[1]
            for row in collect_sorted_by_id(
                make_documents(spark, texts).select("doc_id", model.score())
            )
        ]
    )


@pytest.mark.parametrize(
    ("job", "label", "threshold", "least_accuracy"),
    [
        (jobs.toxicity_scores, "toxic", 0.5, 0.99),
        (jobs.quality_scores, "quality", 0.3, 0.99),
    ],
)
def test_meets_minimum_holdout_accuracy(spark, job, label, threshold, least_accuracy):
    folder = data_dir("sf0.1")
    scored = job(spark, folder).toPandas()
    assert len(scored) == read_sample_table(folder, "documents").num_rows
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in scored.doc_id
    ]
    assert (scored.predicted == (scored.score >= threshold)).all()
    holdout = scored[scored.held_out].merge(
        read_sample_table(folder, "labels").to_pandas()
    )
    assert (holdout.predicted == holdout[label]).mean() >= least_accuracy


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.quality_scores])
def test_holdout_labels_do_not_leak_into_scores(spark, tmp_path, job):
    folder = data_dir("sf0.001")
    shutil.copy(f"{folder}/documents.parquet", tmp_path)
    labels = read_sample_table(folder, "labels").to_pandas()
    holdout_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id
    ]
    labels.loc[holdout_mask, ["toxic", "quality"]] ^= 1
    pq.write_table(pa.table(labels[::-1]), tmp_path / "labels.parquet")
    assert collect_sorted_by_id(job(spark, str(tmp_path))) == collect_sorted_by_id(
        job(spark, folder)
    )


@pytest.mark.parametrize(
    "shard_bytes", [2**30, 60_000], ids=["one shard", "several shards"]
)
def test_learns_skip_gram_word_order_with_sparse_weights(spark, shard_bytes):
    def make_text(i):
        first, second = ("you", "blorg") if i % 2 else ("blorg", "you")
        return (
            f"{generate_text(12, i)} {first} filler{i} {second} {generate_text(12, -i)}"
        )

    docs = make_documents(spark, map(make_text, range(900)))
    labels = make_labels(spark, [0, 1] * 450)
    model = fit_toxicity(docs, labels, shard_bytes=shard_bytes)
    assert (
        list(scores(spark, model, map(make_text, range(1000, 1100))) > 0.5)
        == [False, True] * 50
    )
    assert 0 < len(model.weights) < 100
    assert (
        len(fit_toxicity(docs, labels, learner=Ftrl(l1=0, epochs=1)).weights) > 10_000
    )


@pytest.mark.parametrize(
    "shard_bytes", [2**30, 30_000], ids=["one shard", "several shards"]
)
def test_learns_rare_toxic_term_regardless_of_sharding(spark, shard_bytes):
    suffixes = [
        " zorgblat" if i % 50 == 0 else " ärgblorg" * (i % 10 == 0) for i in range(400)
    ]
    docs = make_documents(
        spark, [generate_text(80, i) + suffix for i, suffix in enumerate(suffixes)]
    )
    model = fit_toxicity(
        docs,
        make_labels(spark, [int(bool(suffix)) for suffix in suffixes]),
        shard_bytes=shard_bytes,
    )
    assert list(
        scores(
            spark, model, [generate_text(60, 999) + " zorgblat", generate_text(60, 999)]
        )
        > 0.5
    ) == [True, False]


def test_detects_trailing_toxic_term_case_insensitively(spark):
    texts = [generate_text(80, i) + " Ärgblorg" * (i % 4 == 0) for i in range(400)]
    model = fit_toxicity(
        make_documents(spark, texts), make_labels(spark, [1, 0, 0, 0] * 100)
    )
    unseen_texts = [
        generate_text(100, 999) + " “ÄRGBLORG”",
        generate_text(100, 999),
        None,
    ]
    assert [
        row.doc_id
        for row in collect_sorted_by_id(
            drop_toxic(make_documents(spark, unseen_texts), model)
        )
    ] == [1, 2]


@pytest.fixture(scope="module")
def insult_model(spark):
    suffixes = ["", "", "", " ärgblorg", "", "", "", " ärgblorgen"]
    texts = [generate_text(80, i) + suffixes[i % 8] for i in range(400)]
    return fit_toxicity(
        make_documents(spark, texts), make_labels(spark, [0, 0, 0, 1] * 100)
    )


def test_detects_unseen_inflection_of_toxic_term_by_stem(spark, insult_model):
    actual = scores(
        spark,
        insult_model,
        [generate_text(80, 999) + suffix * 3 for suffix in (" ärgblorgisch", " ärgb")],
    )
    assert list(actual > 0.5) == [True, False]


def test_detects_toxic_paragraph_despite_benign_padding(spark, insult_model):
    padding = generate_text(100_000, 999)
    toxic_text = " ärgblorg" * 40 + " "
    texts = [
        padding,
        toxic_text + padding,
        padding + toxic_text + padding,
        padding + toxic_text,
        "",
    ]
    assert list(scores(spark, insult_model, texts) > 0.5) == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_detects_toxic_text_at_any_offset_in_long_document(spark, insult_model):
    toxic_text = generate_text(80, 3) + " ärgblorg"
    clean_words = generate_text(3_919, 999).split()
    texts = [
        " ".join([*clean_words[:offset], toxic_text, *clean_words[offset:]])
        for offset in (0, 700, 1_960, 3_919)
    ]
    assert (
        list(
            scores(spark, insult_model, [" ".join(clean_words), toxic_text, *texts])
            > 0.5
        )
        == [False] + [True] * 5
    )


def test_batch_scores_match_individual_scores(spark, insult_model):
    texts = [
        "ärgblorg",
        None,
        generate_text(4_001, 1) + " ärgblorgen",
        "ärg",
        "",
        "blorg " + generate_text(30, 2),
    ]
    batch_scores = (
        make_documents(spark, texts).coalesce(1).select("doc_id", insult_model.score())
    )
    assert [row[1] for row in collect_sorted_by_id(batch_scores)] == [
        scores(spark, insult_model, [text])[0] for text in texts
    ]


@pytest.mark.parametrize("mark", [0, 1])
def test_model_trained_on_single_class_predicts_that_class(spark, mark):
    model = fit_toxicity(
        make_documents(spark, [None, *(generate_text(20, i) for i in range(9))]),
        make_labels(spark, [mark] * 10),
    )
    assert list(scores(spark, model, [None, generate_text(20, 99)]).round()) == [
        mark,
        mark,
    ]


def test_stems_truncate_at_character_boundaries_and_hash_like_words():
    words = Words(
        pa.array(
            [text.encode() for text in ("abc äöüßé ab 日本語🎬の", "", "abcd", "xy")]
        )
    )
    hashes, word_indices = words.stems(4)
    assert list(word_indices) == [1, 3, 4]
    assert list(hashes) == list(
        Words(pa.array(["äöüß 日本語🎬 abcd".encode()])).hashes()
    )


@pytest.mark.parametrize(
    ("fit", "label", "score"),
    [(fit_toxicity, "toxic", 0.1), (fit_quality, "quality", 0.5)],
)
def test_defaults_to_passing_score_without_valid_labels(spark, fit, label, score):
    model = fit(
        make_documents(spark, ["a", "b"]), make_labels(spark, [None, 7, 1], label)
    )
    assert scores(spark, model, [None, "a"]) == pytest.approx([score, score])


@pytest.mark.parametrize("n_labels", [0, 200])
@pytest.mark.parametrize("fit", [fit_toxicity, fit_quality])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, fit, n_labels):
    texts = [generate_text(20, i) + " BLORG!!" * (i % 2) for i in range(200)]
    model = fit(
        make_documents(spark, texts),
        make_labels(spark, [0, 1] * (n_labels // 2), "mark"),
        "mark",
    )
    save_classifier(spark, model, f"{tmp_path}/model.json")
    loaded_model = load_classifier(spark, f"{tmp_path}/model.json")
    assert list(scores(spark, loaded_model, texts)) == list(scores(spark, model, texts))


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs = make_documents(spark, ["copy", "copy", *map(str, range(998))])
    labels = make_labels(spark, [0, 1] * 500)
    assert ("copy", 0.5) in rows(
        sample_labelled_texts(docs, labels.union(labels), "toxic", 1000)
    )
    sample = sorted(rows(sample_labelled_texts(docs, labels, "toxic", 50)))
    assert len(sample) == 50
    assert sample == sorted(
        rows(
            sample_labelled_texts(
                docs.repartition(7), labels.orderBy(desc("doc_id")), "toxic", 50
            )
        )
    )


def test_flattened_trees_learn_interaction_and_match_recursive_traversal():
    features = np.random.default_rng(0).normal(size=(3000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > -0.2)).astype(float)
    forest = Booster(n_trees=30, depth=3).fit(features[:2000], labels[:2000])
    assert np.mean((forest.predict(features[2000:]) > 0.5) == labels[2000:]) > 0.98

    def get_leaf_value(tree, row, node=0):
        if node >= 7:
            return forest.leaves[tree, node - 7]
        return get_leaf_value(
            tree,
            row,
            2 * node
            + 1
            + int(row[forest.features[tree, node]] > forest.thresholds[tree, node]),
        )

    for row in random.Random(0).sample(list(features), 20):
        logit = forest.bias + sum(get_leaf_value(tree, row) for tree in range(30))
        assert forest.predict(row[None])[0] == pytest.approx(1 / (1 + np.exp(-logit)))


def test_document_statistics_match_manual_counts_and_ignore_adjacent_rows():
    actual = document_statistics(
        pa.array([b"Go on.", b"Go on.\nGo on.\n\n#42 ok", b""])
    )
    expected = {
        "n_bytes": 21,
        "n_words": 6,
        "words_per_line": 2,
        "longest_word_bytes": 3,
        "letter_start_share": 5 / 6,
        "closed_line_share": 2 / 3,
        "digit_share": 2 / 22,
        "repeated_word_share": 2 / 6,
        "repeated_bigram_share": 1 / 5,
        "repeated_line_share": 1 / 3,
    }
    assert {name: actual[name][1] for name in expected} == pytest.approx(expected)
    assert {actual[name][2] for name in expected} == {0}


def test_shard_bucket_tables_are_aggregated_on_executors(spark):
    docs = make_documents(
        spark, [generate_text(80, i) + " zorgblat" * (i % 2) for i in range(100)]
    )
    labels = make_labels(spark, [0, 1] * 50)
    tracemalloc.start()
    try:
        model = fit_toxicity(docs, labels, learner=Ftrl(epochs=1), shard_bytes=30_000)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(model.weights) > 0
    assert peak_bytes < 40 * 2**20
