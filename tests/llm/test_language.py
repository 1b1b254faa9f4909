import pytest

from martwright.llm.language import identify_language, train_dictionaries
from martwright.sources.tables import create_local_df
from tests.llm.texts import SYLLABLES, documents, collect_by_doc_id, prose


@pytest.fixture(scope="module")
def examples(spark):
    rows = [(prose(n, language=lang), lang) for lang in SYLLABLES for n in range(30)]
    return create_local_df(
        spark,
        [*rows, (prose(99), None), (None, "dd"), ("123", "ee")],
        "text string, lang string",
    )


@pytest.fixture(scope="module")
def dictionaries(examples):
    return train_dictionaries(examples)


def get_language_verdicts(spark, texts, dictionaries):
    predictions = collect_by_doc_id(
        identify_language(documents(spark, texts), dictionaries), "language"
    )
    assert all(0 <= row["score"] <= 1 for row in predictions)
    return [(row["lang"], row["rejected"]) for row in predictions]


def test_identifies_language_of_unseen_documents_from_full_text(spark, dictionaries):
    texts = [prose(100, 40, lang).upper() for lang in SYLLABLES]
    texts.append(f"{prose(1, 2000, 'aa')} {prose(2, 30_000, 'cc')}")
    assert get_language_verdicts(spark, texts, dictionaries) == [
        (lang, False) for lang in (*SYLLABLES, "cc")
    ]


def test_identifies_language_of_short_texts(spark, dictionaries):
    texts = [prose(101, 4, lang) for lang in SYLLABLES]
    assert get_language_verdicts(spark, texts, dictionaries) == [
        (lang, False) for lang in SYLLABLES
    ]


def test_texts_without_letters_are_undetermined_and_ties_are_rejected(
    spark, dictionaries
):
    texts = [None, "", "12 !? 😀", "東京都"]
    assert get_language_verdicts(spark, texts, dictionaries) == [
        *[("und", True)] * 3,
        ("aa", True),
    ]
    assert get_language_verdicts(spark, [prose(1)], {}) == [("und", True)]


def test_training_is_invariant_to_duplicates_and_row_order(examples, dictionaries):
    assert list(dictionaries) == list(SYLLABLES)
    assert (
        train_dictionaries(examples.union(examples.limit(5)).repartition(3))
        == dictionaries
    )
    with pytest.raises(ValueError, match="more than 2"):
        train_dictionaries(examples, max_languages=2)
