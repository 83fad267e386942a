from __future__ import annotations

import os
import random
from collections import Counter
from pathlib import Path

import pytest
import tokenizers

from tastegrid.llm import jobs
from tastegrid.llm.token_counts import (
    ATTRIBUTION_RULES,
    Tokenizer,
    count_tokens,
    column_sections,
)
from tastegrid.sources.views import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    read_sample_table,
)
from tests.support import data_dir


@pytest.fixture(scope="module")
def tokenizer(spark):
    return Tokenizer.load(spark)


@pytest.fixture(scope="module")
def offsets():
    """Return a function that gets token character offsets from a reference tokenizer with the same vocabulary."""
    reference_tokenizer = tokenizers.Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )
    reference_tokenizer.encode_special_tokens, reference_tokenizer.post_processor = (
        True,
        None,
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).offsets


def test_paragraphs_cover_edge_case_texts_and_token_counts_sum_to_total(
    spark, tokenizer, offsets
):
    texts = [*EDGE_CASE_TEXTS, *(" " * n + "x" for n in (513, 514, 515, 1_600))]
    for row, text in zip(
        collect_sorted_by_id(count_tokens(make_documents(spark, texts), tokenizer)),
        texts,
        strict=True,
    ):
        assert (
            row.n_tokens
            == len(offsets(text))
            == sum(section.n_tokens for section in row.sections)
        )
        assert "".join(
            (text or "")[section.start : section.end] for section in row.sections
        ) == (text or "")


def test_counts_tokens_in_very_long_whitespace_run(spark, tokenizer):
    assert (
        count_tokens(make_documents(spark, [" " * 2_000_000 + "x"]), tokenizer)
        .first()
        .n_tokens
        == 2_000_000
    )


@pytest.mark.parametrize(
    ("rule", "expected"),
    [("first", [1, 0, 0]), ("majority", [0, 1, 0]), ("last", [0, 0, 1])],
)
def test_token_spanning_three_fields_follows_attribution_rule(
    spark, tokenizer, rule, expected
):
    df = local_table(spark, [("in", "format", "ion")], "a STRING, b STRING, c STRING")
    row = count_tokens(
        df, tokenizer, column_sections("a", "b", "c", separator=""), rule
    ).first()
    assert (row.n_tokens, row.n_crossing) == (1, 1)
    assert row.sections == list(
        zip("abc", (0, 2, 8), (2, 8, 11), expected, strict=True)
    )


@pytest.mark.parametrize("rule", ATTRIBUTION_RULES)
def test_counts_match_per_token_attribution_for_random_boundaries(
    spark, tokenizer, offsets, rule
):
    rng = random.Random(0)
    text = "The naïve international 🎬 committee's 日本語 report,\n\n  2024."
    boundaries = [
        sorted(rng.choices(range(len(text) + 1), k=2)) for _ in range(300)
    ] + [[9, 9], [15, 15]]
    input_rows = [
        (doc_id, text[:a] or None, text[a:b] or None, text[b:])
        for doc_id, (a, b) in enumerate(boundaries)
    ]
    df = local_table(spark, input_rows, "doc_id BIGINT, a STRING, b STRING, c STRING")
    choose_section = {
        "first": min,
        "last": max,
        "majority": lambda section_ids: Counter(section_ids).most_common(1)[0][0],
    }[rule]
    actual = collect_sorted_by_id(
        count_tokens(df, tokenizer, column_sections(*"abc", separator=""), rule)
    )
    for row, (a, b) in zip(actual, boundaries, strict=True):
        section_ids_by_token = [
            [(position >= a) + (position >= b) for position in range(*span)]
            for span in offsets(text)
        ]
        expected_counts = Counter(map(choose_section, section_ids_by_token))
        assert [section.n_tokens for section in row.sections] == [
            expected_counts[section_id] for section_id in range(3)
        ]
        assert row.n_crossing == sum(
            len(set(section_ids)) > 1 for section_ids in section_ids_by_token
        )


def test_job_document_token_counts_match_reference_tokenizer(spark, offsets):
    folder = data_dir("sf0.001")
    expected = {
        row["doc_id"]: len(offsets(row["text"]))
        for row in read_sample_table(folder, "documents").to_pylist()
    }
    assert {
        row.doc_id: row.n_tokens
        for row in jobs.paragraph_tokens(spark, folder).collect()
    } == expected
