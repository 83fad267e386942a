"""Licence detection: a paragraph classifier predicts a licence family, and template matching confirms it.

The classifier is a multinomial logistic regression on binary word unigram and bigram features. It is trained on
augmented public licence text for each family, and on paragraphs sampled from the corpus for the ``unknown`` class.
"""

from __future__ import annotations

import random
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_min,
    coalesce,
    length,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from tastegrid.functions.hashing import DEFAULT_SEED
from tastegrid.llm import license_texts as wording
from tastegrid.llm.examples import N_FOLDS, hash_sample
from tastegrid.llm.logistic import log_softmax
from tastegrid.llm.texts import (
    to_list_array,
    to_struct_array,
    map_texts,
    text_or_empty,
    with_fields,
)
from tastegrid.llm.words import (
    HashSet,
    Words,
    count_pairs,
    normalize_text,
    hash_word_pairs,
)

UNKNOWN = "unknown"
MAX_BACKGROUND_PARAGRAPHS = 1_500
MIN_SIMILARITY = 0.8

_EXAMPLES_PER_FAMILY = 200
_BACKGROUND_CHARS = 5_000
_STEPS, _LEARNING_RATE, _L2 = 150, 0.5, 1e-4
_FINDINGS_TYPE = (
    "ARRAY<STRUCT<paragraph: BIGINT, family: STRING, probability: DOUBLE, template: STRING, similarity: DOUBLE, "
    "confirmed: BOOLEAN>>"
)


class _Template(NamedTuple):
    family: int
    text: str
    is_grant: bool


def _unwrap_paragraphs(text: Column | str) -> Column:
    """Normalize the text and replace line breaks with spaces, except at sentence ends and blank lines."""
    return regexp_replace(
        normalize_text(text_or_empty(text)),
        r"\n(?<![.!?\n]\n)(?<![.!?\n]\r\n)(?!\r?\n)",
        " ",
    )


def _generate_templates(
    families: Mapping[str, wording.LicenseFamily],
) -> Iterator[_Template]:
    for label, family in enumerate(families.values(), start=1):
        yield from (
            _Template(label, g.format(name), True)
            for g, name in product(wording.GRANTS, family.names)
        )
        yield from (
            _Template(label, h.format(key), False)
            for h, key in product(wording.HEADERS, family.identifiers)
        )
        yield from (_Template(label, notice, False) for notice in family.notices)


def _tokenize_sentences(sentences: Sequence[str]) -> Words:
    return Words(
        pa.array([sentence.lower().encode() for sentence in sentences], pa.binary())
    )


def _hash_ngrams(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and line index of each unigram and bigram."""
    hashes = words.hashes()
    lines = np.searchsorted(words.line_ends(), words.starts)
    bigrams, bigram_lines = hash_word_pairs(hashes, lines)
    return np.append(hashes, bigrams), np.append(lines, bigram_lines)


def _extract_features(
    vocabulary: HashSet, words: Words
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct ``(line, feature)`` pairs."""
    hashes, lines = _hash_ngrams(words)
    positions, features = vocabulary.find(hashes)
    return count_pairs(lines[positions], features)[:2]


def _build_feature_matrix(vocabulary: HashSet, sentences: Sequence[str]) -> np.ndarray:
    matrix = np.zeros((len(sentences), len(vocabulary.hashes)), np.float32)
    matrix[_extract_features(vocabulary, _tokenize_sentences(sentences))] = 1
    return matrix


def _sum_by_line(
    weights: np.ndarray, lines: np.ndarray, features: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct lines and, for each, the sum of the ``weights`` rows indexed by its features."""
    unique_lines, offsets = np.unique(lines, return_index=True)
    return unique_lines, np.add.reduceat(weights[features], offsets)


@dataclass(frozen=True)
class LicenseModel:
    """A fitted licence classifier and its templates.

    ``weights`` is indexed by feature and class, with ``unknown`` first. ``template_shares`` holds each feature's
    weight in each template. Model size depends only on the licence text, not on the corpus.
    """

    classes: Sequence[str]
    vocabulary: HashSet
    weights: np.ndarray
    bias: np.ndarray
    templates: Sequence[_Template]
    template_shares: np.ndarray

    @cached_property
    def _families(self) -> np.ndarray:
        return np.array([template.family for template in self.templates])

    @cached_property
    def _wordings(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each template, its word hashes and the hashes of its n-grams that are unique to its family."""
        words = _tokenize_sentences([template.text for template in self.templates])
        ngrams, lines = _hash_ngrams(words)
        return [
            (
                ngrams[start:end],
                np.setdiff1d(
                    ngrams[lines == i],
                    ngrams[self._families[lines] != self._families[i]],
                ),
            )
            for i, (start, end) in enumerate(pairwise(words.firsts))
        ]

    def _own_wording(
        self, paragraph: Words, candidates: np.ndarray
    ) -> Iterator[tuple[int, bool]]:
        """Yield ``(template index, confirmed)`` for ``candidates`` whose match is not just overlap with another.

        Families share much of their text, and CC BY is even a substring of CC BY-SA. Exact matches therefore consume
        their words, longest first, and any other template needs an unmatched n-gram unique to its family. A bigram
        from a notice or header confirms the match; a licence name separated from its grant may be only a mention.
        """
        hashes = paragraph.hashes()
        unmatched = np.ones(len(hashes), bool)
        for index in sorted(candidates, key=lambda i: -len(self._wordings[i][0])):
            if len(pattern := self._wordings[index][0]) <= len(hashes):
                for start in np.flatnonzero(
                    (sliding_window_view(hashes, len(pattern)) == pattern).all(axis=1)
                ):
                    if unmatched[start : start + len(pattern)].all():
                        unmatched[start : start + len(pattern)] = False
                        yield index, True
        # Ignore version numbers, which do not distinguish between families.
        unmatched &= ~np.isin(paragraph.data[paragraph.starts], list(b"0123456789"))
        bigrams = hash_word_pairs(hashes, paragraph.owners)[0][
            unmatched[:-1] & unmatched[1:]
        ]
        for index in candidates:
            family_ngrams = self._wordings[index][1]
            if (has_bigram := np.isin(family_ngrams, bigrams).any()) or np.isin(
                family_ngrams, hashes[unmatched]
            ).any():
                yield index, bool(has_bigram) and not self.templates[index].is_grant

    def _further(
        self, text: bytes, scores: np.ndarray, predicted: int, threshold: float
    ) -> list[tuple[int, bool]]:
        """Return the best ``(template index, confirmed)`` match for each family other than ``predicted``."""
        matches = set(
            self._own_wording(
                Words(pa.array([text])), np.flatnonzero(scores >= threshold)
            )
        )
        ranked = sorted(
            matches, key=lambda match: (match[1], scores[match[0]], -match[0])
        )
        best_by_family = {
            self.templates[index].family: (index, confirmed)
            for index, confirmed in ranked
        }
        return [
            match
            for family, match in sorted(best_by_family.items())
            if family != predicted
        ]

    def _find(self, texts: pa.Array, min_similarity: float) -> pa.Array:
        words = Words(texts)
        lines, features = _extract_features(self.vocabulary, words)
        candidates, logits = _sum_by_line(self.weights, lines, features)
        is_license = (logits + self.bias).argmax(axis=1) > 0
        probabilities = np.exp(log_softmax(logits[is_license] + self.bias))
        families = probabilities.argmax(axis=1)

        in_license_line = np.isin(lines, candidates[is_license])
        hits, scores = _sum_by_line(
            self.template_shares, lines[in_license_line], features[in_license_line]
        )
        scores, line_ends = scores.round(9), words.line_ends()
        same_family = families[:, None] == self._families
        is_similar = scores >= min_similarity
        rows = np.arange(len(hits))
        best_templates = np.where(same_family, scores, -1).argmax(axis=1)
        entries = [
            np.column_stack([rows, best_templates, is_similar[rows, best_templates]])
        ]
        for row in np.flatnonzero((is_similar & ~same_family).any(axis=1)):
            paragraph = words.data[
                line_ends[hits[row] - 1] if hits[row] else 0 : line_ends[hits[row]]
            ].tobytes()
            entries += [
                (row, *match)
                for match in self._further(
                    paragraph, scores[row], families[row], min_similarity
                )
            ]
        entries = np.vstack(entries)
        rows, templates, confirmed = entries[np.argsort(entries[:, 0], kind="stable")].T

        first_lines = np.searchsorted(line_ends, words.text_starts)
        doc_indices = np.searchsorted(first_lines, hits[rows], side="right") - 1
        findings = to_struct_array(
            paragraph=hits[rows] - first_lines[doc_indices],
            family=pa.array(self.classes).take(self._families[templates]),
            probability=probabilities[rows, self._families[templates]].astype(float),
            template=pa.array([template.text for template in self.templates]).take(
                templates
            ),
            similarity=scores[rows, templates],
            confirmed=confirmed.astype(bool),
        )
        return to_list_array(doc_indices, findings, len(texts))

    def findings(
        self, text: Column | str = "text", min_similarity: float = MIN_SIMILARITY
    ) -> Column:
        """Return an array with an entry for each paragraph where a family is more probable than ``unknown``.

        Each entry has the zero-based ``paragraph`` index, the ``family``, its ``probability``, its closest
        ``template``, the ``similarity`` (the fraction of that template's n-grams found in the paragraph), and a
        ``confirmed`` flag. A paragraph ends at a blank line or a line that ends a sentence, so wrapped notices are
        not split.

        Any other family also gets an entry if it has a similar template and the paragraph contains text specific to
        it. That entry is not confirmed if the licence name merely appears near the words of a grant.
        """
        return map_texts(
            lambda texts: self._find(texts, min_similarity),
            _FINDINGS_TYPE,
            _unwrap_paragraphs(text),
        )


def _sample_background(docs: DataFrame, n: int) -> list[str]:
    """Sample one non-empty paragraph within the length limit from each of at most ``n`` documents."""
    lines = split(_unwrap_paragraphs("text"), "\n")
    eligible = F.filter(lines, lambda line: length(line).between(1, _BACKGROUND_CHARS))
    selected = array_min(
        transform(eligible, lambda line: struct(xxhash64(line), line.alias("line")))
    ).line
    candidates = docs.select(
        xxhash64("doc_id", "text").alias("key"), selected.alias("line")
    )
    return sorted(
        {
            row.line
            for row in hash_sample(candidates, "key", n, docs.count()).collect()
            if row.line
        }
    )


def _augment_template(
    template: _Template, background: Sequence[str], rng: random.Random
) -> str:
    """Generate a training paragraph from a template, with random word dropout, version and surrounding text."""
    words = template.text.split()
    if len(words) > 12 and rng.random() < 0.3:
        del words[rng.randrange(len(words))]
    if template.is_grant:
        words = [rng.choice(wording.SUBJECTS), rng.choice(wording.VERBS), *words]
    words.append(rng.choice(wording.VERSIONS))
    if rng.random() < 0.25:
        words.insert(0, rng.choice(wording.COPYRIGHTS))
    if rng.random() < 0.4:
        words = [rng.choice(background), *words, rng.choice(background)]
    return " ".join(words)


def _fit_softmax(
    inputs: np.ndarray, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a multinomial logistic regression with full-batch AdaGrad and return its weights and biases."""
    weights = np.zeros((inputs.shape[1] + 1, targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-8)
    for _ in range(_STEPS):
        errors = (
            np.exp(log_softmax(inputs @ weights[1:] + weights[0])) - targets
        ) / len(inputs)
        gradient = np.vstack(
            [errors.sum(axis=0), inputs.T @ errors + _L2 * weights[1:]]
        )
        squared_grad_sum += gradient**2
        weights -= _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return weights[1:], weights[0]


def calibrate(logits: np.ndarray, targets: np.ndarray) -> tuple[float, np.ndarray]:
    """Grid-search the logit scale and first-class offset that minimize log loss on held-out rows.

    As in Platt scaling, labels are smoothed according to class size, so that separable data gives finite values.
    """
    epsilon = 1 / (targets @ targets.sum(axis=0) + 2)[:, None]
    smoothed = targets * (1 - epsilon) + epsilon / targets.shape[1]
    first_class = np.eye(targets.shape[1])[0]
    grid = product(
        np.geomspace(0.25, 4, 25),
        (offset * first_class for offset in np.linspace(-4, 4, 33)),
    )
    return max(
        grid,
        key=lambda params: (
            smoothed * log_softmax(params[0] * logits + params[1])
        ).sum(),
    )


def fit_licenses(
    docs: DataFrame,
    families: Mapping[str, wording.LicenseFamily] = wording.FAMILIES,
    max_background: int = MAX_BACKGROUND_PARAGRAPHS,
    seed: int = DEFAULT_SEED,
) -> LicenseModel:
    """Train on the licence text of ``families``, with up to ``max_background`` paragraphs of ``docs`` as negatives.

    Sampled paragraphs similar to a template are excluded. A fifth of the examples is held out for calibration.
    """
    rng = random.Random(seed)
    templates = list(_generate_templates(families))
    names = [name for family in families.values() for name in family.names]
    negatives = [
        *wording.HARD_NEGATIVES,
        *(mention.format(name) for mention, name in product(wording.MENTIONS, names)),
    ]
    prefixes = [
        f"{verb} {grant}" for verb, grant in product(wording.VERBS, wording.GRANTS)
    ]
    phrases = [
        *(template.text for template in templates),
        *negatives,
        *prefixes,
        *wording.SUBJECTS,
        *wording.VERSIONS,
    ]
    vocabulary = HashSet.of(np.unique(_hash_ngrams(_tokenize_sentences(phrases))[0]))
    in_template = _build_feature_matrix(
        vocabulary, [template.text for template in templates]
    ).T.astype(float)
    shares = in_template / in_template.sum(axis=0)

    sampled = _sample_background(docs, max_background)
    similarities = (_build_feature_matrix(vocabulary, sampled) @ shares).max(axis=1)
    background = [
        "",
        *(
            text
            for text, score in zip(sampled, similarities, strict=True)
            if score < MIN_SIMILARITY
        ),
    ]
    examples = [
        (text, 0) for text in (*background, *negatives, *(8 * wording.HARD_NEGATIVES))
    ]
    for label in range(1, len(families) + 1):
        selected = rng.choices(
            [template for template in templates if template.family == label],
            k=_EXAMPLES_PER_FAMILY,
        )
        examples += [
            (_augment_template(template, background, rng), label)
            for template in selected
        ]
    rng.shuffle(examples)

    texts, labels = zip(*examples, strict=True)
    inputs = _build_feature_matrix(vocabulary, texts)
    targets = np.eye(len(families) + 1, dtype=np.float32)[list(labels)]
    n_held_out = len(examples) // N_FOLDS
    weights, bias = _fit_softmax(inputs[n_held_out:], targets[n_held_out:])
    scale, offset = calibrate(
        inputs[:n_held_out] @ weights + bias, targets[:n_held_out]
    )
    classes = [UNKNOWN, *families]
    return LicenseModel(
        classes,
        vocabulary,
        np.float32(scale) * weights,
        scale * bias + offset,
        templates,
        shares,
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = MIN_SIMILARITY
) -> DataFrame:
    """Add ``license``, ``licenses``, ``needs_review`` and ``findings`` to every row, without a shuffle.

    ``licenses`` lists the confirmed families in alphabetical order. ``license`` is the most probable one, with ties
    broken alphabetically, or ``unknown`` if there is none (e.g. for empty text). ``needs_review`` flags texts where a
    family was detected but never confirmed. See :meth:`LicenseModel.findings` for the per-paragraph details.
    """
    findings = model.findings("text", min_similarity)
    confirmed = F.filter(findings, lambda finding: finding.confirmed)
    best_match = array_min(
        transform(confirmed, lambda f: struct(-f.probability, f.family.alias("family")))
    )
    results = struct(
        coalesce(best_match.family, lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed.family)).alias("licenses"),
        (size(array_except(findings.family, confirmed.family)) > 0).alias(
            "needs_review"
        ),
        findings.alias("findings"),
    )
    return with_fields(docs, results)
