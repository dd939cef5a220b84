"""Toxicity scoring based on the clauses matched by a weighted finite-state grammar.

The grammar (`abuse_grammar`) defines how words combine. The rest is learned from labels: the
lexicon of offensive words and stems, in any language, and the coefficients of the score.
"""

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faunaflow.llm.abuse_grammar import (
    CASCADE,
    CLAUSE_TERMINATORS,
    FINDINGS,
    HARM,
    INSULT,
    RUDE,
    WORD,
    WORD_CLASSES,
    compose,
)
from faunaflow.llm.corpus import sample_labelled_documents
from faunaflow.llm.fitting import SparseMatrix, fit_logistic
from faunaflow.llm.spans import SPAN_FIELDS
from faunaflow.llm.texts import map_text, sanitize_text
from faunaflow.sources.scratch import materialize

MAX_EXAMPLES = 20_000
# Common English insults that seed the lexicon; the labels can lower their weights. An entry ending
# in `*` is a stem and matches all longer words with that prefix.
SEED_INSULTS = """
    asshole bastard bitch clown cretin disgusting dumb dumbass fool idiot idiot* imbecile jerk loser
    losers moron moron* pathetic scum scumbag stupid trash ugly useless worthless
""".split()

_STEM_LENGTHS = (4, 5, 6)
# Minimum gain of a lexicon entry, measured in toxic examples that no other entry covers.
_MIN_GAIN = 3.5
_RESIDUAL_DECAY = 0.7
# Under the prior, a single plain insult scores just above the toxicity threshold.
_PRIOR_COEFFICIENTS = (-4.0, 5.0, 0.0)
_L2_PENALTY = 0.3
_TOKEN_PATTERN = re.compile(
    r"""[^\W_]+(?:['’](?:t|ll|re)\b)?|[.!?;,"“”„«»]|$""", re.IGNORECASE
)
_CLAUSES_TYPE = pa.list_(pa.struct([*SPAN_FIELDS, ("weight", pa.float64())]))


@dataclass(frozen=True)
class ToxicityModel:
    """Weights of offensive words and stems, and the logistic regression coefficients."""

    lexicon: Mapping[str, float]
    coefficients: tuple[float, float, float] = _PRIOR_COEFFICIENTS


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Fit a model on the `labels` (doc_id, toxic) of at most `max_examples` documents.

    Labels other than 0 and 1 are ignored; see `sample_labelled_documents` for null and duplicate
    ids. If either class is missing, the model uses `SEED_INSULTS` and the default coefficients.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1))
    sample = sample_labelled_documents(docs, valid_labels, "toxic", max_examples)
    sample = materialize(
        sample.select(sanitize_text().alias("text"), "label").distinct()
    )
    class_counts = dict(map(tuple, sample.groupBy("label").count().collect()))
    if len(class_counts) < 2:
        return ToxicityModel(dict.fromkeys(SEED_INSULTS, 1.0))

    clean_penalty = max(1.0, 2 * class_counts[1] / class_counts[0])
    lexicon = _select_lexicon_entries(
        _find_lexicon_candidates(sample, clean_penalty), clean_penalty
    )
    training_df = sample.withColumn("clauses", _clauses_column(lexicon)).select(
        "label", *_score_features()
    )
    data = np.array(sorted(training_df.collect()))
    rows, columns = np.indices(data[:, 1:].shape).reshape(2, -1)
    features = SparseMatrix(len(data), rows, columns, data[:, 1:].ravel())
    coefficients = fit_logistic(
        features, data[:, 0], np.array(_PRIOR_COEFFICIENTS), _L2_PENALTY
    )
    return ToxicityModel(lexicon, tuple(coefficients.tolist()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the matched `clauses` (kind, start, end, weight) and a `score` from 0 to 1.

    Both depend only on the text, which is never truncated, so duplicate rows get the same score.
    Null or empty text has no clauses and scores as harmless. Existing `clauses` and `score`
    columns are overwritten; all other columns are preserved.
    """
    logit = sum(
        weight * value for weight, value in zip(model.coefficients, _score_features())
    )
    matched_df = docs.withColumn("clauses", _clauses_column(model.lexicon))
    return matched_df.withColumn("score", 1 / (1 + F.exp(-logit)))


def _score_features() -> list[Column]:
    """Return the features: intercept, clause weight and text length (to offset chance matches)."""
    total_weight = F.aggregate(
        "clauses.weight", F.lit(0.0), lambda acc, weight: acc + weight
    )
    return [
        F.lit(1.0),
        F.sqrt(total_weight),
        F.log1p(F.octet_length(sanitize_text()) / 1000),
    ]


def _find_lexicon_candidates(sample: DataFrame, clean_penalty: float) -> pa.Table:
    """Return (entry, toxic, clean, examples, hits) for seeds and entries that may reach `_MIN_GAIN`.

    `examples` lists the toxic texts containing the entry, and `hits` its frequency in each.
    """
    words = F.explode(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")).alias("word")
    stems = [
        F.when(
            F.length("word") > length,
            F.concat(F.substring("word", 1, length), F.lit("*")),
        )
        for length in _STEM_LENGTHS
    ]
    occurrences = (
        sample.select("label", "text", F.xxhash64("text").alias("example"))
        .select("label", "example", words)
        .select("label", "example", F.explode(F.array("word", *stems)).alias("entry"))
        .filter("entry != ''")
    )
    can_reach_min_gain = F.col("toxic") - clean_penalty * F.col("clean") >= _MIN_GAIN
    candidates = materialize(
        occurrences.groupBy("entry")
        .agg(F.sum("label").alias("toxic"), F.sum(1 - F.col("label")).alias("clean"))
        .filter(can_reach_min_gain | F.col("entry").isin(SEED_INSULTS))
    )
    postings = (
        occurrences.filter("label = 1")
        .join(candidates, "entry", "left_semi")
        .groupBy("entry", "example")
        .count()
        .groupBy("entry")
        .agg(F.sort_array(F.collect_list(F.struct("example", "count"))).alias("uses"))
    )
    return (
        candidates.join(postings, "entry", "left")
        .selectExpr(
            "entry", "toxic", "clean", "uses.example as examples", "uses.count as hits"
        )
        .toArrow()
        .sort_by("entry")
    )


def _select_lexicon_entries(
    candidates: pa.Table, clean_penalty: float
) -> dict[str, float]:
    """Greedily select the entries that best cover toxic examples, penalising hits in clean ones.

    Each hit reduces an example's residual, so a harmless word that merely co-occurs with offensive
    ones, as in near-duplicates of one toxic text, has little gain. Once an entry is selected, it
    and any entries matched by its stem are excluded from further selection.
    """
    entries = candidates["entry"].to_pylist()
    toxic_counts = candidates["toxic"].to_numpy()
    clean_counts = candidates["clean"].to_numpy()
    hits = SparseMatrix.from_lists(candidates["examples"], candidates["hits"])
    examples, columns = np.unique(hits.columns, return_inverse=True)
    coverage = SparseMatrix(
        hits.height, hits.rows, columns, 1 - _RESIDUAL_DECAY**hits.values
    )
    residuals = np.full(len(examples), 1 / (1 - _RESIDUAL_DECAY))
    lexicon = dict.fromkeys(SEED_INSULTS, 1.0)
    costs = clean_penalty * clean_counts

    def add_entry(index: int) -> None:
        weight = lexicon[entries[index]] = float(
            (toxic_counts[index] + 1) / (toxic_counts + clean_counts + 1)[index]
        )
        entry_mask = coverage.rows == index
        residuals[columns[entry_mask]] *= 1 - weight * coverage.values[entry_mask]
        costs[[fnmatchcase(entry, entries[index]) for entry in entries]] = np.inf

    for index in np.flatnonzero(np.isin(entries, SEED_INSULTS)):
        add_entry(index)
    while (gains := coverage.dot(residuals) - costs).max(initial=0) >= _MIN_GAIN:
        add_entry(gains.argmax())
    return lexicon


def _clauses_column(lexicon: Mapping[str, float]) -> Column:
    return map_text(partial(_match_clauses, compose(*CASCADE), lexicon), _CLAUSES_TYPE)


def _match_clauses(
    machine: list[dict], lexicon: Mapping[str, float], texts: pa.Array
) -> pa.Array:
    """Return the matched clauses of each text.

    The state machine resets on each line and cannot match without a `RUDE` or `HARM` word, so
    lines without one are skipped.
    """

    @cache
    def classify_token(token: str) -> tuple[str, float]:
        word = token.lower().replace("’", "'")
        entries = [
            word,
            *(f"{word[:length]}*" for length in _STEM_LENGTHS if len(word) > length),
        ]
        weight = max(lexicon.get(entry, 0.0) for entry in entries)
        return WORD_CLASSES.get(word, RUDE if weight else WORD), weight

    def iter_clauses(line: str, offset: int) -> Iterator[tuple]:
        state = 0
        start = None
        rude_weight = 1.0
        kind_weights = {}
        for token in _TOKEN_PATTERN.finditer(line):
            symbol, word_weight = classify_token(token[0] or ".")
            start = token.start() if start is None else start
            rude_weight = word_weight if symbol == RUDE else rude_weight
            state, output, weight = machine[state][symbol]
            if output in FINDINGS:
                weight *= rude_weight if output == INSULT else 1
                kind_weights[output] = kind_weights.get(output, 0.0) + weight
            elif symbol in CLAUSE_TERMINATORS:
                if kind_weights:
                    kind = max(kind_weights, key=kind_weights.get)
                    yield kind, offset + start, offset + token.end(), sum(
                        kind_weights.values()
                    )
                start, kind_weights = None, {}

    triggers = [
        *lexicon,
        *(word for word, word_class in WORD_CLASSES.items() if word_class == HARM),
    ]
    prefilter = (
        "(?i)(?:^|[^a-z0-9])(?:"
        + "|".join(re.escape(t.rstrip("*")) for t in triggers)
        + ")"
    )
    matches = [[] for _ in range(len(texts))]
    candidate_rows = pc.indices_nonzero(pc.match_substring_regex(texts, prefilter))
    lines = pc.split_pattern(texts.take(candidate_rows), "\n")
    line_has_trigger = iter(
        pc.match_substring_regex(lines.flatten(), prefilter).to_pylist()
    )
    for row, row_lines in zip(candidate_rows.to_pylist(), lines.to_pylist()):
        offset = 0
        for line in row_lines:
            if next(line_has_trigger):
                matches[row] += iter_clauses(line, offset)
            offset += len(line) + 1
    return pa.array(matches, _CLAUSES_TYPE)
