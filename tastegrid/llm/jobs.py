"""Jobs that run each corpus operator with its default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, lit, lower, lpad, sha2, size

from tastegrid.llm import (
    chat,
    licenses,
    mixing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    toxicity,
)
from tastegrid.llm.decontamination import Decontaminator
from tastegrid.llm.examples import is_held_out
from tastegrid.llm.tables import read_corpus_table, read_training_labels
from tastegrid.llm.texts import text_or_empty
from tastegrid.llm.token_counts import Tokenizer, count_tokens


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def _add_predictions(docs: DataFrame, score: Column, threshold: float) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash, as 16 hex digits, and the lowest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def source_mixture(
    spark: SparkSession, data_dir: str, token_share: float = mixing.TOKEN_SHARE
) -> DataFrame:
    """Draw a sample balanced by source, language and topic; return each document's sampling probability and outcome."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "source", "lang"
    )
    return mixing.fit_balanced_mixture(docs, token_share).draw(docs).drop("text")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on 80% of the labels and score every document."""
    docs = _read_texts(spark, data_dir)
    model = quality_classifier.fit_quality(docs, read_training_labels(spark, data_dir))
    return _add_predictions(docs, model.score(), quality_classifier.THRESHOLD)


def paragraph_tokens(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count tokens per document and per paragraph."""
    return count_tokens(
        _read_texts(spark, data_dir), Tokenizer.load(spark, vocabulary)
    ).drop("text")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on 80% of the labels and score every document."""
    docs = _read_texts(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    return _add_predictions(docs, model.score(), toxicity.THRESHOLD)


# Reference SQL for the columns of quality_verdicts that do not depend on the compression codec.
BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           list_filter(string_split(coalesce(text, ''), chr(10)),
                       lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents),
places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split),
windows AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS 4 PRECEDING) AS words FROM places
    QUALIFY place >= 5),
repeated AS (SELECT doc_id, place FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, words) > 1),
covered AS (
    SELECT doc_id, count(DISTINCT word) AS n
    FROM (SELECT doc_id, unnest(range(place - 4, place + 1)) AS word FROM repeated) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (doc_id)
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every document against the length, repetition and compressibility rules."""
    return quality_rules.apply_rules(_read_texts(spark, data_dir)).drop("text")


def byte_shards(
    spark: SparkSession, data_dir: str, n_shards: int = 8, output_dir: str | None = None
) -> DataFrame:
    """Assign documents to byte-balanced shards and return the assignments; write the shards if ``output_dir`` is set.

    ``law`` names the balancing criterion. ``grown_shard`` is null because adding a shard moves every shard boundary.
    """
    sharded = sharding.assign_shards(
        read_corpus_table(spark, data_dir, "documents"), n_shards
    )
    return (
        sharding.write_shards(sharded, output_dir) if output_dir else sharded
    ).select(
        "doc_id",
        sharding.document_size().alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS id, item_id::VARCHAR AS item_id, text FROM benchmark
    UNION ALL SELECT false, doc_id, NULL, text FROM documents),
split AS MATERIALIZED (
    SELECT is_item, id, item_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM texts),
ahead AS (
    SELECT *, list(word) OVER (PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM (SELECT is_item, id, item_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM split)),
windows AS (SELECT DISTINCT item_id, run FROM ahead WHERE is_item AND len(run) = least(n, 13)),
probes AS (
    SELECT id, place, width, run[1:width] AS run FROM ahead, (SELECT DISTINCT len(run) AS width FROM windows)
    WHERE NOT is_item AND len(run) >= width),
hits AS (
    SELECT id, count(DISTINCT word) AS n_hit, count(DISTINCT item_id) AS n_items,
           string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (SELECT id, item_id, unnest(range(place, place + width)) AS word FROM probes JOIN windows USING (run))
    GROUP BY id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_hit, 0) AS n_hit, coalesce(n_items, 0) AS n_items,
       sha256(coalesce(items, '')) AS items_sha256, coalesce(20 * n_hit >= len(words), false) AS contaminated
FROM split LEFT JOIN hits USING (id) WHERE NOT is_item
"""


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's benchmark overlap, with a count and digest of the matched item ids."""
    scanned = Decontaminator(read_corpus_table(spark, data_dir, "benchmark")).scan(
        _read_texts(spark, data_dir)
    )
    n_items = size("item_ids").cast("long")
    digest = sha2(array_join("item_ids", ","), 256)
    item_cols = [n_items.alias("n_items"), digest.alias("items_sha256")]
    return scanned.select("doc_id", "n_words", "n_hit", *item_cols, "contaminated")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license families that each document declares, with the supporting paragraphs."""
    docs = _read_texts(spark, data_dir)
    return licenses.scan_licenses(docs, licenses.fit_licenses(docs)).drop("text")


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert conversations to canonical JSON, validating their tool calls against the ``tools`` table."""
    turns, tools = (
        read_corpus_table(spark, data_dir, name) for name in ("conversations", "tools")
    )
    return chat.pack_conversations(chat.format_messages(turns, tools))
