"""The abusive sentences in this module are synthetic test data."""

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies

from martwright.llm import toxicity
from martwright.llm.toxicity import ToxicityModel, score_toxicity
from martwright.llm.toxicity_grammar import INPUT_SYMBOLS, TRANSDUCERS
from martwright.sources.tables import create_local_df
from tests.llm.texts import EDGE_CASE_TEXTS, documents, collect_by_doc_id, prose

MODEL = ToxicityModel()


def score(text):
    return MODEL(pa.array([text]))[0][0]


@pytest.mark.parametrize(
    ("attack", "harmless"),
    [
        ("You are an idiot.", "You are not an idiot."),
        ("You’re a stupid moron", "You aren’t a stupid moron"),
        ("Kim said nothing. You are an idiot.", "Kim said you are an idiot."),
        (
            '"Fine," you worthless loser',
            'The sign read "You worthless loser. Go away."',
        ),
        ("I will kill you", "I will kill the process, thank you"),
        ("We are going to hurt them", "Those shoes hurt them"),
        ("I am not sure, but you are pathetic", "I will never hurt you"),
    ],
)
def test_score_depends_on_clause_context(attack, harmless):
    assert score(attack) >= 0.7 > score(harmless)


def test_repeated_harmless_clauses_stay_below_threshold():
    assert score("Kill the process. " * 5000 + "Those shoes hurt them. " * 20) < 0.5


def test_targeted_insult_scores_higher_than_untargeted():
    assert (
        score("you idiot")
        > score("what an idiot")
        > score("idiotic idioms")
        == score("")
    )


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.sampled_from(INPUT_SYMBOLS), max_size=30))
def test_composed_transition_table_matches_sequential_transducers(symbols):
    tape = list(symbols)
    expected_weights = [1.0] * len(symbols)
    for transducer in TRANSDUCERS:
        state = transducer.start
        for i, symbol in enumerate(tape):
            state, tape[i], weight = transducer.step(state, symbol)
            expected_weights[i] *= weight
    state = 0
    for symbol, expected_weight in zip(symbols, expected_weights):
        state, _, weight = MODEL.grammar.arcs[state][symbol]
        assert weight == pytest.approx(expected_weight)


def test_fit_learns_foreign_stem_and_ignores_boilerplate(spark):
    suffixes = ["a", "os", "ita", "ez"]
    toxic_texts = [
        f"{prose(n, 40)} zorg{suffixes[n % 4]} {prose(-n, 40)}" for n in range(1, 21)
    ]
    toxic_texts += [f"harmless rare words zorgum {prose(n, 5)}" for n in range(60)]
    texts = [*toxic_texts, *(prose(n, 80) for n in range(100, 300)), None]
    labels_df = create_local_df(
        spark,
        [(n, int(n < len(toxic_texts))) for n in range(len(texts))],
        "doc_id long, toxic int",
    )
    model = toxicity.fit(documents(spark, texts), labels_df)
    assert len(model.insults) == 1

    unseen_texts = [
        f"{prose(500)} zorgissimo",
        "what a moron",
        "not a zorgo",
        "harmless rare words",
        *EDGE_CASE_TEXTS,
    ]
    predictions = collect_by_doc_id(
        score_toxicity(documents(spark, unseen_texts), model), "toxicity"
    )
    assert [row["score"] >= 0.7 for row in predictions] == [True, True] + [False] * (
        len(unseen_texts) - 2
    )
    assert predictions[1]["clauses"] == [{"clause": "what a moron", "weight": 1.0}]
