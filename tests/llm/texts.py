"""Synthetic texts and helpers for the corpus tests."""

import random

from martwright.sources.tables import create_local_df

SYLLABLES = {
    "aa": "ka ki ku ta te to na ni mo ra shi yu".split(),
    "bb": "sch ung ber ein ach pf ö ge lich keit".split(),
    "cc": "eau oi é que tre ou aux ment ille ç".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "x",
    "Two WORDS",
    "İstanbul ΣΑΣ Straße \u00a0 \u2028 \ufeff e\u0301 \x00 😀 東京都",
    "12 345 !?",
    "same line\nsame line\n\n \n \nsame line\r\n",
    "a" * 200_000,
]


def prose(seed, n_words=120, language="aa"):
    rng = random.Random(f"{seed} {language}")
    words = (
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).rstrip()


def make_low_quality_text(seed, language="aa"):
    """Generate text corrupted with all caps, extra symbols or repeated words."""
    words = prose(seed, language=language).split()
    corruptions = (
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word}###",
        lambda word: f"{word} {word}",
    )
    return " ".join(map(corruptions[seed % 3], words))


def documents(spark, texts):
    return create_local_df(
        spark, enumerate(texts), "doc_id bigint, text string"
    ).coalesce(2)


def collect_by_doc_id(df, column):
    """Collect the values of ``column``, ordered by ``doc_id``."""
    return df.select("doc_id", column).toArrow().sort_by("doc_id").column(1).to_pylist()


def extract_span_texts(text, spans):
    return [(span["kind"], text[span["start"] : span["end"]]) for span in spans]


def get_base_spans(spans):
    return [
        (span["kind"], span["start"], span["end"]) for span in spans if span["is_base"]
    ]
