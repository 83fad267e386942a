from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from tastegrid.llm import jobs
from tastegrid.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    fingerprint,
    near_duplicate_groups,
)
from tastegrid.sources.views import local_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_documents,
    generate_text,
    read_sample_table,
)
from tests.support import data_dir, get_physical_plan, rows


def plain_fingerprint(text, width=3):
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        words[start : start + width]
        for start in range(max(1, len(words) - width + 1))
        if words
    ]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints):
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_on_edge_case_texts(spark, width):
    actual = collect_sorted_by_id(
        make_documents(spark, EDGE_CASE_TEXTS).select(
            "doc_id", fingerprint("text", width)
        )
    )
    assert [row[1] % 2**64 for row in actual] == [
        plain_fingerprint(text, width) for text in EDGE_CASE_TEXTS
    ]


@pytest.mark.parametrize(
    ("distance", "shared_blocks", "bucket_rows"),
    [(3, 3, 256), (3, 1, 8), (0, 1, 1), (5, 2, 64)],
)
def test_finds_each_close_pair_once_regardless_of_bucket_splits(
    spark, distance, shared_blocks, bucket_rows
):
    rng, values = random.Random(0), {0, 2**63, 2**64 - 1}
    for centre, flippable_bits in (
        (rng.getrandbits(64), range(64)),
        (0, range(54, 64)),
    ):
        values |= {
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 4)))
            for _ in range(200)
        }
    signed_values = sorted(value - (value >> 63 << 64) for value in values)
    df = local_table(spark, zip(2 * signed_values), "fingerprint BIGINT")
    expected = [
        (a, b)
        for a, b in combinations(signed_values, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    ]
    assert (
        sorted(rows(find_close_pairs(df, distance, shared_blocks, bucket_rows)))
        == expected
    )


def test_transitive_near_duplicates_share_connected_component(spark):
    words, texts = generate_text(1_500).split(), []
    for step in range(40):
        words[step * 30] = f"edit{step}"
        texts.append(" ".join(words))
    fingerprints = dict(enumerate(map(plain_fingerprint, texts)))
    expected = reference_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 3
        for doc_id, component_id in expected.items()
    )
    assert (
        dict(
            rows(
                near_duplicate_groups(make_documents(spark, texts)).select(
                    "doc_id", "component_id"
                )
            )
        )
        == expected
    )


def test_job_matches_brute_force_pairwise_comparison(spark):
    folder = data_dir("sf0.001")
    fingerprints = {
        row["doc_id"]: plain_fingerprint(row["text"])
        for row in read_sample_table(folder, "documents").to_pylist()
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in sorted(reference_components(fingerprints).items())
    ]
    assert [
        row[:3] for row in collect_sorted_by_id(jobs.near_duplicates(spark, folder))
    ] == expected


def test_deduplication_keeps_one_row_per_group_and_shuffles_texts_once(
    spark, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    a, b, c = (generate_text(50, seed) for seed in range(3))
    input_rows = [
        (5, a),
        (5, a),
        (7, a.upper()),
        (None, a),
        (None, b),
        (None, b),
        (7, c),
        (9, None),
        (8, " "),
    ]
    input_rows += [(doc_id, a) for doc_id in range(100, 400)]
    deduplicated = drop_near_duplicates(
        local_table(spark, input_rows, "doc_id BIGINT, text STRING")
    )
    assert (
        get_physical_plan(deduplicated).count("Exchange hashpartitioning(identity")
        == 2
        == get_physical_plan(deduplicated).count("Exchange") - 1
    )
    assert sorted(rows(deduplicated), key=str) == sorted(
        [(5, a), (None, b), (7, c), (8, " ")], key=str
    )


def test_exploded_bucket_keys_are_not_broadcast_for_small_input(spark):
    assert "Broadcast" not in get_physical_plan(
        find_close_pairs(spark.range(1_000).selectExpr("xxhash64(id) AS fingerprint"))
    )
