from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tastegrid.llm import jobs, mixing
from tastegrid.llm.mixing import Margin, fit_mixture, rake, word_count_and_topic
from tastegrid.operators import sizing
from tests.llm.corpus import collect_sorted_by_id, make_documents
from tests.support import data_dir, get_physical_plan, rows

TARGETS = {
    "source": {"web": 0.5, "books": 0.3, "code": 0.2},
    "lang": {"en": 0.6, "de": 0.3, "unknown": 0.1},
    "topic": {"0": 0.5, "1": 0.5},
}


@pytest.fixture(scope="module")
def docs(spark):
    """Build a corpus skewed towards English web pages, with language and topic correlated with source."""
    return spark.range(40_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "CASE WHEN id % 10 < 6 THEN 'web' WHEN id % 10 < 9 THEN 'books' ELSE 'code' END AS source",
        "CASE WHEN id % 7 = 0 THEN NULL WHEN id % 7 < 3 - sign(id % 10 % 3) THEN 'de' ELSE 'en' END AS lang",
        "int(id % 11 < id % 10) AS topic",
        "50 + id % 101 AS tokens",
    )


def marginal_shares(pdf, margin, token_counts):
    return (token_counts.groupby(pdf[margin]).sum() / token_counts.sum()).to_dict()


def expected_tokens(mixture):
    return {row.level: row.expected for row in mixture.report.collect()}


def test_mixture_matches_all_target_marginals(docs):
    mixture = fit_mixture(
        docs,
        {name: Margin(name, weights) for name, weights in TARGETS.items()},
        "tokens",
        0.3,
    )
    draws = mixture.draw(docs).toPandas()
    assert (draws.n_tokens * draws.probability).sum() == pytest.approx(
        0.3 * draws.n_tokens.sum()
    )
    for margin, weights in TARGETS.items():
        assert marginal_shares(
            draws, margin, draws.n_tokens * draws.probability
        ) == pytest.approx(weights)
        assert marginal_shares(
            draws, margin, draws.n_tokens * draws.sampled
        ) == pytest.approx(weights, abs=0.015)

    sample = mixture.sample(docs)
    assert "+- Exchange" not in get_physical_plan(sample)
    assert sorted(rows(sample)) == sorted(rows(mixture.sample(docs.repartition(5))))
    assert [row.doc_id for row in collect_sorted_by_id(sample)] == sorted(
        draws.doc_id[draws.sampled]
    )


def test_raking_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 100, 400])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(
        tokens, levels, [np.array([70.0, 30]), np.array([40.0, 60])]
    )
    assert (a + b, a + c, a * d / (b * c)) == pytest.approx((70, 40, 16))


def test_undersized_level_is_fully_sampled_and_unlisted_level_is_excluded(docs):
    mixture = fit_mixture(
        docs,
        {"source": Margin("source", {"code": 9, "web": 1, "absent": 5})},
        lit(1),
        0.25,
    )
    assert expected_tokens(mixture) == pytest.approx(
        {"code": 4_000, "web": 6_000, None: 0}
    )


def test_high_cardinality_margin_has_one_target_per_source(spark):
    tokens_expr = "CASE WHEN id < 1000 THEN 40000 WHEN id < 2000 THEN 10000 ELSE 100 END AS tokens"
    docs = spark.range(3_000).selectExpr(
        "id AS doc_id", "'' AS text", "id AS source", tokens_expr
    )
    mixture = fit_mixture(
        docs, {"source": Margin("source", exponent=0.5)}, "tokens", 0.01
    )
    probabilities = np.array(
        [row.probability for row in collect_sorted_by_id(mixture.draw(docs))]
    )
    assert probabilities / probabilities[1_000] == pytest.approx(
        np.repeat([0.5, 1, 10], 1_000)
    )
    assert set(expected_tokens(mixture)) == set(map(str, range(3_000)))


def test_distributed_fit_without_broadcast_matches_in_memory_probabilities(
    docs, monkeypatch, configure
):
    margins = {
        "source": Margin("source", exponent=0),
        "lang": Margin("lang", {"en": 2}, rest=1),
    }
    in_memory_draws = collect_sorted_by_id(
        fit_mixture(docs, margins, "tokens", 0.4).draw(docs)
    )
    monkeypatch.setattr(mixing, "LOCAL_CELLS", 0)
    monkeypatch.setattr(sizing, "BROADCAST_BYTES", 0)
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    distributed_draws = fit_mixture(docs, margins, "tokens", 0.4).draw(docs)
    assert "Broadcast" not in get_physical_plan(distributed_draws)
    assert [
        row.probability for row in collect_sorted_by_id(distributed_draws)
    ] == pytest.approx([row.probability for row in in_memory_draws])
    assert {row.probability for row in in_memory_draws if row.source == "code"} == {1}


def test_conflicting_margins_are_logged(docs, caplog):
    margins = {
        "one": Margin("topic", {"0": 9, "1": 1}),
        "other": Margin("topic", {"0": 1, "1": 9}),
    }
    mixture = fit_mixture(docs, margins, "tokens", 0.1)
    assert "a level of one misses its target" in caplog.text
    assert all(0 <= row.probability <= 1 for row in mixture.probabilities.collect())
    with pytest.raises(ValueError, match="not negative"):
        Margin("source", {"web": -1})


def test_texts_with_same_keyword_get_same_topic(spark):
    texts = ["Rivers and rivers and lakes", "more on RIVERS", "a b", None]
    actual = collect_sorted_by_id(
        make_documents(spark, texts).select(
            "doc_id", word_count_and_topic(n_topics=2**30)
        )
    )
    assert [row[1].n_words for row in actual] == [5, 3, 2, 0]
    assert actual[0][1].topic == actual[1][1].topic != actual[2][1].topic is None


def test_job_smooths_source_and_language_distributions(spark):
    draws = jobs.source_mixture(spark, data_dir("sf0.01")).toPandas()
    for margin, exponent in (("source", 0.5), ("lang", 0.7)):
        weights = draws.groupby(margin).n_tokens.sum() ** exponent
        actual = marginal_shares(draws, margin, draws.n_tokens * draws.probability)
        assert actual == pytest.approx((weights / weights.sum()).to_dict(), abs=1e-4)
