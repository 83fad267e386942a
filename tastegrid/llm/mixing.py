"""Sample a corpus to match target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), fits the token count of each cell (a combination
of levels) to the target margins. This gives each cell a probability, used to sample its documents without replacement.
Both passes over the corpus are map-side, so even a source with a third of all rows causes no skew. Sampling shuffles
the documents only if there are too many cells to broadcast.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_min,
    avg,
    coalesce,
    count,
    create_map,
    greatest,
    least,
    lit,
    octet_length,
    posexplode,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from tastegrid.functions.hashing import DEFAULT_SEED
from tastegrid.llm.examples import hash_uniform
from tastegrid.llm.texts import map_texts, flatten_results
from tastegrid.llm.words import Words, count_pairs
from tastegrid.operators.batches import columns, first_n_per_group
from tastegrid.operators.sizing import broadcast_if_small
from tastegrid.workspace import checkpoint_as_parquet

log = logging.getLogger(__name__)

UNKNOWN = "unknown"
TOKEN_SHARE = 0.5
# Maximum number of cells to rake on the driver. Above this, the same iterations run as Spark jobs.
LOCAL_CELLS = 250_000

_KEYWORD_BYTES = 5
_MAX_SWEEPS = 2_000
_CONVERGED, _CLOSE_ENOUGH = 1e-9, 1e-3
# Cap the product of scaling factors, which would overflow if the margins conflict.
_MAX_PRODUCT = 1e100
# Estimated size of a cell in a broadcast table, excluding its level names.
_CELL_BYTES = 128


@dataclass(frozen=True)
class Margin:
    """Target shares for the values of ``level``. Nulls map to the level ``unknown``.

    ``weights`` gives a relative weight per level, and unlisted levels split the ``rest`` weight in proportion to their
    size. Without ``weights``, a level's weight is its token count raised to ``exponent``: 1 preserves the corpus
    distribution and 0 makes it uniform. Every level then gets its own target, regardless of cardinality.
    """

    level: Column | str
    weights: Mapping[str, float] | None = None
    rest: float = 0.0
    exponent: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf
            for weight in (self.rest, *(self.weights or {}).values())
        ):
            raise ValueError("weights must be finite and not negative")


def word_count_and_topic(text: Column | str = "text", n_topics: int = 8) -> Column:
    """Return a struct of ``n_words`` and ``topic``, as proxies for a corpus without token counts or topics.

    The topic is a hash bucket of the text's keyword, its most frequent word of five bytes or more, or null if none.
    """

    def compute(texts: pa.Array) -> dict[str, object]:
        words = Words(texts, lower=True)
        is_long = words.ends - words.starts >= _KEYWORD_BYTES
        doc_indices, hashes, counts = count_pairs(
            words.owners[is_long], words.hashes()[is_long] >> np.uint64(24)
        )
        keyword_indices, _ = first_n_per_group(doc_indices, [-counts], 1)
        topics = np.full(len(texts), -1)
        topics[doc_indices[keyword_indices]] = hashes[keyword_indices] % n_topics
        return {"n_words": words.counts, "topic": pa.array(topics, mask=topics < 0)}

    return map_texts(compute, "n_words BIGINT, topic BIGINT", text)


def _margin_levels(margins: Mapping[str, Margin]) -> Column:
    values = {
        name: F.col(m.level) if isinstance(m.level, str) else m.level
        for name, m in margins.items()
    }
    return struct(
        *(
            coalesce(value.cast("string"), lit(UNKNOWN)).alias(name)
            for name, value in values.items()
        )
    )


def _cell_key(margins: Mapping[str, Margin]) -> Column:
    """Build an array key from a row's ``levels``, with null for any level in its margin's ``rest`` group."""
    levels = (
        (F.col("levels")[name], margin.weights) for name, margin in margins.items()
    )
    return array(
        *(
            col if weights is None else when(col.isin(list(weights)), col)
            for col, weights in levels
        )
    )


def _level_weight(margin: Margin, level: Column, tokens: Column) -> Column:
    """Return the weight of ``level`` given its token count."""
    if margin.weights is None:
        return when(tokens > 0, F.pow(tokens, margin.exponent)).otherwise(0.0)
    lookup = create_map(
        *(
            lit(item)
            for name, weight in margin.weights.items()
            for item in (name, float(weight))
        )
    )
    return coalesce(lookup.cast("MAP<STRING, DOUBLE>")[level], lit(float(margin.rest)))


def _sum_by_level(cells: DataFrame, **metrics: Column) -> DataFrame:
    """Sum each metric over the cells, grouped by ``(axis, level)`` for all margins."""
    by_level = cells.select("*", posexplode("cell").alias("axis", "level")).groupBy(
        "axis", "level"
    )
    return by_level.agg(
        *(F.sum(metric).cast("double").alias(name) for name, metric in metrics.items())
    )


def _allocate_targets(
    cells: DataFrame, margins: list[Margin], token_share: float
) -> DataFrame:
    """Allocate the token budget by weight and return ``(axis, level, target, whole)``.

    A level too small for its share is included in full (``whole``), and its shortfall is redistributed by weight.
    """
    axis, tokens, usable, weight = map(F.col, ("axis", "n_tokens", "usable", "weight"))
    eligible = (
        array_min(
            array(
                *(
                    _level_weight(m, F.col("cell")[i], tokens)
                    for i, m in enumerate(margins)
                )
            )
        )
        > 0
    )
    sizes = _sum_by_level(
        cells, available=tokens, usable=when(eligible, tokens).otherwise(0)
    )
    weights = array(
        *(
            _level_weight(margin, F.col("level"), F.col("available"))
            for margin in margins
        )
    )
    levels = checkpoint_as_parquet(sizes.withColumn("weight", weights[axis]))

    budget = least(token_share * F.sum("available"), F.sum(usable))
    scales, prev_scales = [0.0] * len(margins), None
    # Each exhausted level raises the tokens per unit of weight, so iterate until no more levels are exhausted.
    while scales != prev_scales:
        share = lit(scales)[axis] * weight
        scale = (budget - F.sum(when(usable <= share, usable).otherwise(0))) / F.sum(
            when(usable > share, weight)
        )
        new_scales = dict(levels.groupBy(axis).agg(scale).collect())
        scales, prev_scales = [
            max(old, new_scales.get(i) or 0.0) for i, old in enumerate(scales)
        ], scales
    keep_all = (usable > 0) & (share >= usable * (1 - _CONVERGED))
    return levels.select(
        axis, "level", least(usable, share).alias("target"), keep_all.alias("whole")
    )


def rake(
    tokens: np.ndarray,
    levels: list[np.ndarray],
    quotas: list[np.ndarray],
    keep_all: np.ndarray | bool = False,
) -> np.ndarray:
    """Fit per-cell sampling probabilities so that expected ``tokens`` meet the ``quotas`` of each margin's ``levels``.

    Each probability is a product of one factor per margin, clipped at 1. Each iteration rescales the factors margin by
    margin. Cells flagged ``keep_all`` start above 1, which they would otherwise take thousands of iterations to reach.
    """
    product = np.where(keep_all, _MAX_PRODUCT, np.ones(len(tokens)))
    for _ in range(_MAX_SWEEPS):
        converged = True
        for level, quota in zip(levels, quotas, strict=True):
            expected = np.bincount(level, tokens * np.minimum(product, 1), len(quota))
            converged &= np.allclose(expected, quota, rtol=_CONVERGED)
            factors = np.divide(
                quota, expected, out=np.zeros(len(quota)), where=expected > 0
            )
            product = np.minimum(product * factors[level], _MAX_PRODUCT)
        if converged:
            break
    return np.minimum(product, 1)


def _rake_in_memory(cells: DataFrame, targets: DataFrame, n_margins: int) -> DataFrame:
    """Run :func:`rake` on the driver and return ``(cell, probability)``."""
    table = cells.orderBy("cell").toArrow()
    all_targets = targets.toArrow()
    levels, quotas, keep_all = [], [], False
    for axis in range(n_margins):
        axis_targets = all_targets.filter(pc.field("axis") == axis)
        level = pc.index_in(
            pc.list_element(table["cell"], axis), axis_targets["level"].combine_chunks()
        ).to_numpy()
        quota, keep_all_by_level = columns(axis_targets, "target", "whole")
        levels.append(level)
        quotas.append(quota)
        keep_all |= keep_all_by_level[level]
    probabilities = rake(table["n_tokens"].to_numpy(), levels, quotas, keep_all)
    return cells.sparkSession.createDataFrame(
        pa.table({"cell": table["cell"], "probability": probabilities})
    )


def _rake_distributed(
    cells: DataFrame, targets: DataFrame, n_margins: int
) -> DataFrame:
    """Compute ``(cell, probability)`` with the :func:`rake` algorithm in Spark, without collecting cells or levels."""
    quotas = [
        targets.filter(F.col("axis") == axis).drop("axis") for axis in range(n_margins)
    ]
    # Single-element arrays make the join keys null-safe.
    join_keys = [F.slice("cell", axis + 1, 1) for axis in range(n_margins)]
    state = cells.withColumn("product", lit(1.0))
    for axis, (key, quota) in enumerate(zip(join_keys, quotas, strict=True)):
        lookup = quota.select(
            array("level").alias("key"),
            F.col("target").alias(f"target_{axis}"),
            "whole",
        )
        initial = when(F.col("whole"), _MAX_PRODUCT).otherwise(F.col("product"))
        state = (
            state.withColumn("key", key)
            .join(lookup, "key")
            .withColumn("product", initial)
            .drop("key", "whole")
        )
    state = checkpoint_as_parquet(state)

    probability = least("product", lit(1.0))
    expected = F.col("supplied")
    for _ in range(_MAX_SWEEPS):
        state = state.withColumn("converged", lit(True))
        for axis, key in enumerate(join_keys):
            keyed = state.withColumn("key", key)
            target = F.col(f"target_{axis}")
            sums = keyed.groupBy("key").agg(
                F.sum(F.col("n_tokens") * probability).alias("supplied")
            )
            factor = zeroifnull(try_divide(target, expected))
            updates = {
                "product": least(F.col("product") * factor, lit(_MAX_PRODUCT)),
                "converged": F.col("converged")
                & (F.abs(expected - target) <= _CONVERGED * target),
            }
            state = checkpoint_as_parquet(
                keyed.join(sums, "key").withColumns(updates).drop("key", "supplied")
            )
        if state.filter("NOT converged").isEmpty():
            break
    return state.select("cell", probability.alias("probability"))


def _build_report(cells: DataFrame, targets: DataFrame, names: list[str]) -> DataFrame:
    """Report available, target and expected tokens per level, given ``cells (cell, n_tokens, probability)``."""
    sums = _sum_by_level(
        cells,
        available=F.col("n_tokens"),
        expected=F.col("n_tokens") * F.col("probability"),
    )
    join_key = struct("axis", "level").alias("key")
    report = (
        sums.filter("available > 0")
        .select("*", join_key)
        .join(targets.select(join_key, "target"), "key")
    )
    return report.select(
        lit(names)[F.col("axis")].alias("margin"),
        "level",
        "available",
        "target",
        "expected",
    )


@dataclass(frozen=True)
class Mixture:
    """Calibrated ``probabilities (cell, probability)``, broadcast if small, and a report of fit against the targets.

    ``report`` has ``(margin, level, available, target, expected)`` in tokens, with a null level for the ``rest`` group.
    """

    margins: Mapping[str, Margin]
    tokens: Column
    probabilities: DataFrame
    report: DataFrame

    def _drawn(self, docs: DataFrame, seed: int) -> DataFrame:
        cols = [
            _margin_levels(self.margins).alias("levels"),
            self.tokens,
            hash_uniform(lit(seed), "doc_id", "text").alias("draw"),
        ]
        keyed = docs.select(struct("*").alias("document"), *cols).withColumn(
            "cell", _cell_key(self.margins)
        )
        probability = zeroifnull("probability").alias("probability")
        results = struct(
            "levels.*",
            "n_tokens",
            probability,
            (F.col("draw") < probability).alias("sampled"),
        )
        return keyed.join(self.probabilities, "cell", "left").select(
            "document", results.alias("results")
        )

    def draw(self, docs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Add each margin's level, ``n_tokens``, ``probability`` and ``sampled`` to every row.

        Sampling uses a hash of the seed, id and text, so duplicate rows get the same result. A combination of levels
        not seen during fitting has probability 0.
        """
        return flatten_results(self._drawn(docs, seed))

    def sample(self, docs: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
        """Return the rows that :meth:`draw` marks as sampled, unchanged."""
        return self._drawn(docs, seed).filter("results.sampled").select("document.*")


def fit_mixture(
    docs: DataFrame,
    margins: Mapping[str, Margin],
    tokens: Column | str,
    token_share: float = TOKEN_SHARE,
) -> Mixture:
    """Fit sampling probabilities that retain ``token_share`` of all ``tokens`` and satisfy all ``margins``.

    Null and negative token counts are treated as zero, and a level without tokens is never sampled. A level too small
    for its share is included in full, and its shortfall is redistributed. If the margins cannot all be met, the
    closest fit is used, a warning is logged and the report shows the deviations.
    """
    if not margins or not 0 < token_share <= 1:
        raise ValueError(
            f"give at least one margin and a token share in (0, 1], got {token_share}"
        )
    tokens = greatest(tokens, lit(0)).cast("long").alias("n_tokens")
    total = F.sum("n_tokens").alias("n_tokens")
    token_counts = docs.select(_margin_levels(margins).alias("levels"), tokens)
    cells = checkpoint_as_parquet(
        token_counts.groupBy(_cell_key(margins).alias("cell")).agg(total)
    )
    n_cells, name_bytes = cells.agg(
        count("*"), avg(octet_length(array_join("cell", "")))
    ).first()
    targets = _allocate_targets(cells, list(margins.values()), token_share)
    rake_fn = _rake_in_memory if n_cells <= LOCAL_CELLS else _rake_distributed
    probabilities = checkpoint_as_parquet(rake_fn(cells, targets, len(margins)))
    probabilities = broadcast_if_small(
        probabilities, n_cells, _CELL_BYTES + math.ceil(name_bytes or 0)
    )

    report = _build_report(cells.join(probabilities, "cell"), targets, list(margins))
    gap = F.abs(F.col("expected") - F.col("target"))
    missed = (
        report.filter(gap > _CLOSE_ENOUGH * F.col("target"))
        .groupBy("margin")
        .agg(F.max(struct(gap, "target")))
    )
    for margin, worst in sorted(missed.collect()):
        log.warning(
            "a level of %s misses its target by %.0f of %.0f tokens", margin, *worst
        )
    return Mixture(margins, tokens, probabilities, report)


def fit_balanced_mixture(docs: DataFrame, token_share: float = TOKEN_SHARE) -> Mixture:
    """Fit a mixture that rebalances ``source`` strongly and ``lang`` and topic mildly, counting words as tokens."""
    profile = word_count_and_topic()
    margins = {
        "source": Margin("source", exponent=0.5),
        "lang": Margin("lang", exponent=0.7),
        "topic": Margin(profile.topic, exponent=0.7),
    }
    return fit_mixture(docs, margins, profile.n_words, token_share)
