"""Score text quality with cumulative-link ordinal regression (McCullagh, 1980).

A single weight vector over hashed text features gives each text a score. Ordered thresholds map
scores to grades: P(grade >= k) = sigmoid(score - threshold k). These tail probabilities are used
to filter documents, and their sum is the expected grade.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.corpus import sample_labelled_documents
from faunaflow.llm.fitting import SparseMatrix, minimize, sigmoid
from faunaflow.llm.texts import to_list_array, map_text, splitmix64, split_words

MAX_EXAMPLES = 8_000
NUM_HASH_BUCKETS = 1 << 14

_L2_PENALTY = 0.1
_FEATURES_TYPE = pa.struct(
    [("buckets", pa.list_(pa.int32())), ("values", pa.list_(pa.float32()))]
)


@dataclass(frozen=True)
class OrdinalModel:
    """Weights for the hashed features, and ascending thresholds for grades 1 and above."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tails(self, text: Column | str = "text") -> Column:
        """Return an array column of P(grade >= k) for k >= 1. Texts without words get grade 0."""
        return map_text(self._tails, pa.list_(pa.float64()), text)

    def _tails(self, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        tail_probs = sigmoid(features.dot(self.weights)[:, None] - self.thresholds)
        tail_probs[np.bincount(features.rows, minlength=len(texts)) == 0] = 0
        return pa.FixedSizeListArray.from_arrays(
            tail_probs.ravel(), len(self.thresholds)
        )


def fit_ordinal_model(
    docs: DataFrame,
    ratings: DataFrame,
    top_grade: int,
    max_examples: int = MAX_EXAMPLES,
) -> OrdinalModel:
    """Fit an ordinal model to the `ratings` (doc_id, grade) of at most `max_examples` documents.

    Grades range from 0 to `top_grade`; null and out-of-range grades are ignored. See
    `sample_labelled_documents` for how null and duplicate ids are handled. With no ratings, all
    grades are equally likely.
    """
    if top_grade < 1:
        raise ValueError("there must be at least two grades")
    valid_ratings_df = ratings.filter(F.col("grade").between(0, top_grade))
    sample = (
        sample_labelled_documents(docs, valid_ratings_df, "grade", max_examples)
        .select(
            "label",
            F.xxhash64("text").alias("hash"),
            map_text(_extract_arrow_features, _FEATURES_TYPE).alias("x"),
        )
        .select("label", "hash", "x.*")
        .toArrow()
        .sort_by([("hash", "ascending"), ("label", "ascending")])
    )
    features = SparseMatrix.from_lists(sample["buckets"], sample["values"])
    return _fit_ordinal_regression(features, sample["label"].to_numpy(), top_grade)


def grade_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Add the columns `expected_grade`, `tail_probability` (P(grade >= min_grade)) and `selected`.

    Every row is scored independently on its full text, regardless of length or id, including
    duplicate rows. Null or blank texts get grade 0. The `min_probability` threshold is inclusive.
    Existing columns with these three names are overwritten, and all others are preserved.
    """
    if not 1 <= min_grade <= len(model.thresholds):
        raise ValueError(f"min_grade must be from 1 to {len(model.thresholds)}")
    # Reuse an output column name for the intermediate array to avoid colliding with input columns.
    tail_probs = F.col("tail_probability")
    return docs.withColumn("tail_probability", model.tails()).withColumns(
        {
            "expected_grade": sum(
                tail_probs[grade] for grade in range(len(model.thresholds))
            ),
            "tail_probability": tail_probs[min_grade - 1],
            "selected": tail_probs[min_grade - 1] >= min_probability,
        }
    )


def select_documents(
    docs: DataFrame,
    model: OrdinalModel,
    min_grade: int = 1,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter `docs` to the rows selected by `grade_documents`, leaving all columns unchanged."""
    nested_df = docs.select("text", F.struct("*").alias("row"))
    graded_df = grade_documents(nested_df, model, min_grade, min_probability)
    return graded_df.filter("selected").select("row.*")


def _fit_ordinal_regression(
    features: SparseMatrix, grades: np.ndarray, top_grade: int
) -> OrdinalModel:
    """Fit the model, parameterised as weights, the first threshold and log threshold gaps."""
    num_lower_grades = np.arange(1, top_grade + 1)
    uniform_thresholds = np.log(num_lower_grades / (top_grade + 1 - num_lower_grades))
    prior = np.concatenate(
        [
            np.zeros(NUM_HASH_BUCKETS),
            uniform_thresholds[:1],
            np.log(np.diff(uniform_thresholds)),
        ]
    )

    def build_model(params: np.ndarray) -> OrdinalModel:
        increments = np.append(
            params[NUM_HASH_BUCKETS],
            np.exp(params[NUM_HASH_BUCKETS + 1 :].clip(-20, 20)),
        )
        return OrdinalModel(params[:NUM_HASH_BUCKETS], np.cumsum(increments))

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = build_model(params)
        deviation = params - prior
        cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
        scores = features.dot(model.weights)
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        gap_factor = -np.expm1(lower - upper)
        losses = (
            np.logaddexp(0, lower - scores)
            + np.logaddexp(0, scores - upper)
            - np.log(gap_factor)
        )

        grad_lower = sigmoid(lower - scores) + 1 / gap_factor - 1
        grad_upper = 1 - 1 / gap_factor - sigmoid(scores - upper)
        cutpoint_indices = np.append(grades, grades + 1)
        grad_cutpoints = np.bincount(
            cutpoint_indices, np.append(grad_lower, grad_upper), len(cutpoints)
        )
        grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
            1, np.diff(model.thresholds)
        )
        gradient = np.append(
            features.column_sums(-grad_lower - grad_upper, NUM_HASH_BUCKETS),
            grad_threshold_params,
        )
        return (
            losses.sum() + _L2_PENALTY / 2 * deviation @ deviation,
            gradient + _L2_PENALTY * deviation,
        )

    return build_model(minimize(objective, prior))


def _extract_features(texts: pa.Array) -> SparseMatrix:
    """Hash each word into a unigram feature and a shape feature that flags consecutive repeats.

    Feature values are square roots of relative frequencies, so the L2 norm is independent of
    text length.
    """
    words, rows = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    ids = encoded.indices.to_numpy()
    lowercased = (
        pc.utf8_lower(vocabulary).cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, lowercased), np.uint64, len(lowercased)
    )
    is_repeat = (np.diff(ids, prepend=-1) == 0) & (np.diff(rows, prepend=-1) == 0)

    buckets = np.stack(
        [hashes[ids], _hash_word_shapes(vocabulary)[ids] + is_repeat]
    ) & (NUM_HASH_BUCKETS - 1)
    flat_indices, counts = np.unique(
        rows * NUM_HASH_BUCKETS + buckets.astype(np.int64), return_counts=True
    )
    frequencies = counts / (2 * np.bincount(rows))[flat_indices // NUM_HASH_BUCKETS]
    return SparseMatrix(
        len(texts),
        flat_indices // NUM_HASH_BUCKETS,
        flat_indices % NUM_HASH_BUCKETS,
        np.sqrt(frequencies),
    )


def _hash_word_shapes(words: pa.Array) -> np.ndarray:
    """Hash each word's casing, whether it is all digits, and any leading or trailing symbol."""
    shape_features = [
        pc.utf8_is_upper(words),
        pc.utf8_is_title(words),
        pc.utf8_is_digit(words),
    ]
    for edge_chars in (
        pc.utf8_slice_codeunits(words, 0, 1),
        pc.utf8_slice_codeunits(words, -1),
    ):
        symbols = pc.if_else(
            pc.utf8_is_alnum(edge_chars), "a", edge_chars
        ).dictionary_encode()
        code_points = pa.array(map(ord, symbols.dictionary.to_pylist()), pa.int32())
        shape_features.append(code_points.take(symbols.indices))
    hashes = np.zeros(len(words), np.uint64)
    for feature in shape_features:
        hashes = splitmix64(hashes + feature.cast(pa.uint64()).to_numpy(), 0)
    return hashes


def _extract_arrow_features(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    list_arrays = [
        to_list_array(x, features.rows, len(texts))
        for x in (features.columns, features.values)
    ]
    return pa.StructArray.from_arrays(list_arrays, _FEATURES_TYPE.names)
