"""Detect personal data (PII) using weak supervision, without hand-labelled spans.

High-recall patterns generate candidates, and labeling functions vote on them. Spark counts each
vote pattern across the corpus. From these aggregated counts, expectation-maximisation estimates
each labeling function's vote distribution on true and false candidates (Dawid and Skene, 1979).
The resulting soft labels train the final classifier, which also uses each candidate's words and
surrounding context as features.
"""

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.fitting import SparseMatrix, fit_logistic, sigmoid
from faunaflow.llm.labelers import (
    HIGH_CONFIDENCE_KINDS,
    HIGH_CONFIDENCE_PATTERNS,
    AMBIGUOUS_PATTERNS,
    PII_KINDS,
    LABELING_FUNCTIONS,
    Candidate,
)
from faunaflow.llm.spans import SPAN_FIELDS, find_matches, mask
from faunaflow.llm.texts import map_text
from faunaflow.sources.scratch import materialize

MAX_EXAMPLES = 20_000

_NUM_HASH_BUCKETS = 1 << 16
_L2_PENALTY = 0.05
_CONTEXT_CHARS, _CONTEXT_WORDS = 40, 3
# A vote pattern (the `ballot` column) has one symbol per labeling function: against, abstain or
# for. A space means the function does not apply to the candidate's kind.
_VOTE_SYMBOLS = "-0+"
# Prior pseudo-counts of a labeling function's votes on false and true candidates.
_PRIOR_VOTES = np.array([[[3.0, 16.8, 0.2]], [[0.2, 9.8, 10.0]]])
_EM_ITERATIONS = 100
_EXAMPLES_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("ballot", pa.string()),
            ("features", pa.list_(pa.int32())),
        ]
    )
)
_SPANS_TYPE = pa.list_(pa.struct([*SPAN_FIELDS, ("probability", pa.float64())]))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic regression weights over hashed features, and estimated labeler accuracies."""

    weights: np.ndarray
    reliabilities: dict[str, float]

    def spans(self, texts: pa.Array) -> list[list[tuple]]:
        """Return each text's high-confidence spans and ambiguous spans with probability > 0.5."""
        spans = [[] for _ in range(len(texts))]
        for row, candidate in _find_candidates(texts):
            score = np.inf
            if candidate.kind not in HIGH_CONFIDENCE_KINDS:
                score = self.weights[
                    _hash_features(candidate, _encode_votes(candidate))
                ].sum()
            if score > 0:
                spans[row].append(
                    (candidate.kind, candidate.start, candidate.end, sigmoid(score))
                )
        return [sorted(row_spans, key=lambda span: span[1]) for row_spans in spans]


def fit_span_classifier(
    docs: DataFrame, max_examples: int = MAX_EXAMPLES
) -> SpanClassifier:
    """Fit the label model on all candidates, then the classifier on up to `max_examples` of them.

    Identical candidates with identical context are deduplicated, so duplicate texts do not bias
    the fit. The sample is stratified by vote pattern so that rare patterns are included. If the
    corpus has no candidates, the classifier accepts only the high-confidence kinds.
    """
    candidates_df = materialize(
        docs.select(F.inline(map_text(_build_examples, _EXAMPLES_TYPE))).distinct()
    )
    # Safe to collect: at most 3^n rows per kind with n labeling functions, for any corpus size.
    pattern_counts = candidates_df.groupBy("kind", "ballot").count().toArrow()
    pattern_counts = pattern_counts.sort_by(
        [("kind", "ascending"), ("ballot", "ascending")]
    )
    posteriors, reliabilities = fit_label_model(*pattern_counts.to_pydict().values())

    soft_labels_df = docs.sparkSession.createDataFrame(
        pattern_counts.append_column("belief", pa.array(posteriors))
    )
    sampling_key = F.shiftrightunsigned(F.xxhash64("features"), 1).cast(
        "double"
    ) * F.col("count")
    sample = (
        candidates_df.join(F.broadcast(soft_labels_df), ["kind", "ballot"])
        .orderBy(sampling_key, "features")
        .limit(max_examples)
        .toArrow()
    )
    features = SparseMatrix.from_lists(sample["features"])
    weights = fit_logistic(
        features, sample["belief"].to_numpy(), np.zeros(_NUM_HASH_BUCKETS), _L2_PENALTY
    )
    return SpanClassifier(weights, reliabilities)


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Add a `personal_data` column with the PII spans (kind, start, end, probability) in `text`.

    Spans are sorted by start, with ties in `PII_KINDS` order. Every row is scanned in full,
    regardless of length or id, including duplicate rows. Null or empty texts have no spans. An
    existing `personal_data` column is overwritten, and all other columns are preserved.
    """
    spans = map_text(
        lambda texts: pa.array(classifier.spans(texts), _SPANS_TYPE), _SPANS_TYPE
    )
    return docs.withColumn("personal_data", spans)


def redact_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """Replace spans detected by `find_personal_data` with placeholders like `[EMAIL]` or `[NAME]`.

    All rows and other columns are preserved. Texts with no detected PII, including null and empty
    texts, are unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        texts_with_spans = zip(texts, classifier.spans(texts))
        return pa.array(
            [
                mask(text.as_py(), spans) if spans else None
                for text, spans in texts_with_spans
            ]
        )

    return docs.withColumn(
        "text", F.coalesce(map_text(redact_batch, pa.string()), "text")
    )


def fit_label_model(
    kinds: list[str], vote_patterns: list[str], counts: list[int]
) -> tuple[np.ndarray, dict[str, float]]:
    """Estimate P(PII) for each (kind, vote pattern) pair and each labeling function's accuracy.

    Two constraints prevent label switching and class collapse: high-confidence kinds are fixed as
    true, and ambiguous candidates with no positive vote are fixed as false.
    """
    one_hot = [
        [[symbol == vote for vote in _VOTE_SYMBOLS] for symbol in pattern]
        for pattern in vote_patterns
    ]
    votes = np.array(one_hot, float).reshape(
        -1, len(LABELING_FUNCTIONS), len(_VOTE_SYMBOLS)
    )
    kind_indices = np.array([PII_KINDS.index(name) for name in kinds], np.intp)
    is_high_confidence = kind_indices < len(HIGH_CONFIDENCE_KINDS)
    has_positive_vote = votes[:, :, -1].any(axis=1)

    vote_counts = np.repeat(_PRIOR_VOTES, len(LABELING_FUNCTIONS), axis=1)
    kind_odds = np.ones(len(PII_KINDS))
    for _ in range(_EM_ITERATIONS):
        log_lik_false, log_lik_true = np.log(
            vote_counts / vote_counts.sum(axis=2, keepdims=True)
        )
        log_odds = np.log(kind_odds[kind_indices]) + np.einsum(
            "blv,lv->b", votes, log_lik_true - log_lik_false
        )
        posteriors = np.where(
            is_high_confidence, 1.0, has_positive_vote * sigmoid(log_odds)
        )

        expected_counts = np.array([1 - posteriors, posteriors]) * counts
        vote_counts = _PRIOR_VOTES + np.einsum("cb,blv->clv", expected_counts, votes)
        num_false, num_true = (
            1 + np.bincount(kind_indices, weights, len(PII_KINDS))
            for weights in expected_counts
        )
        kind_odds = num_true / num_false

    correct = vote_counts[0, :, 0] + vote_counts[1, :, -1]
    incorrect = vote_counts[0, :, -1] + vote_counts[1, :, 0]
    names = [labeler.name for labeler in LABELING_FUNCTIONS]
    return posteriors, dict(zip(names, (correct / (correct + incorrect)).tolist()))


def _find_candidates(texts: pa.Array) -> Iterator[tuple[int, Candidate]]:
    """Yield each row's high-confidence matches and any ambiguous matches not overlapping them."""
    find_words = re.compile(r"\w+").findall
    for row, matches in find_matches(
        texts, HIGH_CONFIDENCE_PATTERNS + AMBIGUOUS_PATTERNS
    ).items():
        text = matches[0][1].string
        covered = bytearray(len(text))
        for pattern, match in matches:
            start, end = match.span(match.re.groupindex.get("value", 0))
            if pattern.kind in HIGH_CONFIDENCE_KINDS:
                covered[start:end] = b"\1" * (end - start)
            elif any(covered[start:end]):
                continue
            before = find_words(text[max(0, start - _CONTEXT_CHARS) : start].lower())[
                -_CONTEXT_WORDS:
            ]
            after = find_words(text[end : end + _CONTEXT_CHARS].lower())[
                :_CONTEXT_WORDS
            ]
            span = text[start:end]
            yield row, Candidate(
                pattern.kind, start, end, span, find_words(span.lower()), before, after
            )


def _encode_votes(candidate: Candidate) -> str:
    return "".join(
        (
            _VOTE_SYMBOLS[labeler.vote(candidate) + 1]
            if candidate.kind in labeler.kinds
            else " "
        )
        for labeler in LABELING_FUNCTIONS
    )


def _hash_features(candidate: Candidate, vote_pattern: str) -> list[int]:
    shape = re.sub(r"\d", "9", re.sub(r"[^\W\d]+", "a", candidate.text))
    feature_names = [
        "bias",
        f"shape {shape}",
        f"ballot {vote_pattern}",
        *(
            f"vote {index}{symbol}"
            for index, symbol in enumerate(vote_pattern)
            if symbol != " "
        ),
        *(f"word {word}" for word in sorted(set(candidate.words))),
        *(f"before {word}" for word in candidate.before),
        *(f"after {word}" for word in candidate.after),
    ]
    return [
        zlib.crc32(f"{candidate.kind} {name}".encode()) % _NUM_HASH_BUCKETS
        for name in feature_names
    ]


def _build_examples(texts: pa.Array) -> pa.Array:
    examples = [[] for _ in range(len(texts))]
    for row, candidate in _find_candidates(texts):
        vote_pattern = _encode_votes(candidate)
        examples[row].append(
            (candidate.kind, vote_pattern, _hash_features(candidate, vote_pattern))
        )
    return pa.array(examples, _EXAMPLES_TYPE)
