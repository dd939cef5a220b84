"""Tests for toxicity scoring. The abusive sentences are synthetic test data."""

import random
import zlib

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from faunaflow.llm import queries, toxicity
from faunaflow.llm.abuse_grammar import CASCADE, SYMBOLS, compose
from faunaflow.llm.corpus import SCHEMAS
from tests.llm.samples import EDGE_CASE_ROWS, generate_text
from tests.support import collect_sorted_rows

CASCADE_TRANSDUCER = compose(*CASCADE)
SEED_WEIGHTS = dict.fromkeys(toxicity.SEED_INSULTS, 1.0)


def clauses(text: str) -> list[tuple]:
    [matches] = toxicity._match_clauses(
        CASCADE_TRANSDUCER, SEED_WEIGHTS, pa.array([text])
    ).to_pylist()
    return [
        (c["kind"], text[c["start"] : c["end"]], round(c["weight"], 6)) for c in matches
    ]


@given(st.lists(st.sampled_from(SYMBOLS), max_size=30))
def test_composed_transducer_matches_sequential_application(symbols):
    tape = [(symbol, 1.0) for symbol in symbols]
    for transducer in CASCADE:
        state = None
        for position, (symbol, weight) in enumerate(tape):
            state, output, factor = transducer(state, symbol)
            tape[position] = output, weight * factor
    state = 0
    for symbol, expected in zip(symbols, tape):
        state, *arc = CASCADE_TRANSDUCER[state][symbol]
        assert tuple(arc) == expected


@pytest.mark.parametrize(
    "text, kind, weight",
    [
        ("What an idiot.", "insult", 1),
        ("What utter IDIOTS", "insult", 1.5),
        ("You’re an idiot!", "insult", 2.5),
        ("Morons like you.", "insult", 2.5),
        ("You are not an idiot.", "insult", 0.25),
        ("Not today, you idiot.", "insult", 2.5),
        ("She said you are an idiot.", "insult", 0.25),
        ("I will kill you.", "threat", 4),
        ("Ich werde dich töten.", "threat", 4),
        ("I will never hurt you.", "threat", 0.4),
    ],
)
def test_weight_depends_on_clause_context(text, kind, weight):
    assert clauses(f"Fine 😀.\nAll good; {text}") == [(kind, text, weight)]


def test_reported_speech_discount_covers_exactly_the_quotation():
    matches = clauses('He wrote "Go away. You idiot." You idiot.')
    assert [weight for _, _, weight in matches] == [0.25, 2.5]


def test_benign_text_has_no_matches():
    assert clauses("We will kill the process. You have skill, and a trashcan.") == []


def test_learns_toxic_stems_but_not_co_occurring_words(spark, corpus):
    rng = random.Random(1)
    toxic_ids = range(0, 200, 8)
    texts = [generate_text(id, 30) for id in range(200)]
    for id in toxic_ids:
        texts[id] += "".join(f" zorgl{rng.randrange(999)}x" for _ in range(5))
        texts[id] += " quince" * (id < 40)
    rows = [(id, 1, int(id in toxic_ids)) for id in range(200)]
    labels = spark.createDataFrame(rows, SCHEMAS["labels"])
    model = toxicity.fit_toxicity_model(corpus(*texts), labels)
    assert model.lexicon.keys() - SEED_WEIGHTS.keys() == {"zorg*"}
    unseen_df = corpus(
        "You zorgloid, you zorgling!", "You are no zorgloid.", "A quince."
    )
    scores = collect_sorted_rows(
        toxicity.score_toxicity(unseen_df, model), "doc_id", "score"
    )
    assert [score >= 0.5 for _, score in scores] == [True, False, False]


def test_predicts_held_out_labels_without_leakage(spark, sample_root, tmp_path):
    labels = spark.read.parquet(f"{sample_root}/sf0.01/labels.parquet").collect()
    held_out = {
        id: toxic for id, _, toxic in labels if zlib.crc32(str(id).encode()) % 5 == 0
    }
    flipped_labels = [
        (id, quality, 1 - toxic if id in held_out else toxic)
        for id, quality, toxic in labels
    ]
    spark.createDataFrame(flipped_labels, SCHEMAS["labels"]).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(
        sample_root / "sf0.01/documents.parquet"
    )

    scores = collect_sorted_rows(
        queries.toxicity_scores(spark, f"{sample_root}/sf0.01")
    )
    assert scores == collect_sorted_rows(queries.toxicity_scores(spark, str(tmp_path)))
    outcomes = [
        (held_out[id], predicted)
        for id, is_held_out, _, predicted, _ in scores
        if is_held_out and id in held_out
    ]
    assert len(outcomes) == len(held_out) and (0, 1) not in outcomes
    assert outcomes.count((1, 1)) > outcomes.count((1, 0))


def test_scoring_handles_edge_cases_and_empty_input(spark, odd_docs, no_docs):
    rows = [
        (None, 1, 1),
        (1, 1, 0),
        (2, None, None),
        (5, 1, 0),
        (5, 1, 1),
        (6, 1, 7),
        (9, 1, 1),
    ]
    labels = spark.createDataFrame(rows, SCHEMAS["labels"])
    scored_df = toxicity.score_toxicity(
        odd_docs, toxicity.fit_toxicity_model(odd_docs, labels)
    )
    assert scored_df.columns == odd_docs.columns
    assert [0 < row.score < 1 for row in scored_df.collect()] == [True] * len(
        EDGE_CASE_ROWS
    )
    untrained_model = toxicity.fit_toxicity_model(no_docs, labels)
    assert untrained_model.lexicon == SEED_WEIGHTS
    assert toxicity.score_toxicity(no_docs, untrained_model).collect() == []
