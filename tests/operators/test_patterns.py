import math
import random
from collections import Counter
from itertools import combinations

import pytest

from martwright.operators.itemsets import distinct_baskets, frequent_itemsets
from martwright.operators.markov import (
    MarkovMixture,
    ClusterConvergenceError,
    fit_markov_mixture,
)
from martwright.operators.series import forecast
from martwright.sources.tables import create_local_df
from tests.support import assert_rows


def test_frequent_itemsets_match_brute_force_with_large_baskets(spark):
    rng = random.Random(6)
    items = [f"item {i}" for i in range(38)] + ["ｚ", "😀"]
    baskets = [rng.sample(items[-12:], rng.randint(1, 5)) for _ in range(297)] + [
        items
    ] * 3
    counts = Counter(
        subset
        for basket in baskets
        for size in (1, 2, 3)
        for subset in combinations(sorted(basket), size)
    )
    rows = [
        (basket_id, item)
        for basket_id, basket in enumerate(baskets)
        for item in basket * 2
    ]
    baskets_df = distinct_baskets(
        create_local_df(spark, rows, "basket int, item string"), "basket", "item"
    )
    frequent = frequent_itemsets(baskets_df, min_count=3, min_support=0.03)
    assert frequent.basket_total == 300
    assert_rows(
        frequent.sets, [(list(subset), n) for subset, n in counts.items() if n >= 9]
    )


def make_transitions_df(spark, sequences):
    transitions = [
        (sequence_id, from_state, to_state)
        for sequence_id, sequence in enumerate(sequences)
        for from_state, to_state in zip([None, *sequence], sequence)
    ]
    return create_local_df(
        spark, transitions, "id int, from_state string, to_state string"
    )


def test_markov_mixture_separates_chains_differing_only_in_direction(spark):
    rng = random.Random(7)
    cycles = ["abcde" * 3, "edcba" * 3]
    sequences = [
        cycles[n % 2][rng.randrange(5) :][: rng.randint(4, 8)] for n in range(200)
    ]
    model = fit_markov_mixture(make_transitions_df(spark, sequences), "id", clusters=2)

    reloaded = MarkovMixture.from_table(model.to_table(spark))
    assignments = sorted(
        reloaded.assign(
            make_transitions_df(spark, [*sequences, "abcXde"]), "id"
        ).collect()
    )
    assert [row.sequence_length for row in assignments] == [*map(len, sequences), 6]
    forward_ids, reverse_ids = (
        {row.cluster_id for row in assignments[start::2]} for start in (0, 1)
    )
    assert len(forward_ids) == len(reverse_ids) == 1 and forward_ids != reverse_ids


def test_clusters_meet_min_share_with_skewed_sequence_lengths(spark):
    rng = random.Random(8)
    sequences = [
        rng.choices("abcdefghij", k=length) for length in [20_000, *[2, 3, 4] * 100]
    ]
    transitions_df = make_transitions_df(spark, sequences)
    model = fit_markov_mixture(transitions_df, "id", clusters=4, min_share=0.15)
    cluster_sizes = Counter(
        row.cluster_id for row in model.assign(transitions_df, "id").collect()
    )
    assert len(cluster_sizes) == 4 and min(cluster_sizes.values()) >= 0.15 * len(
        sequences
    )


def test_cluster_assignments_are_independent_of_arrow_batch_size(spark, settings):
    rng = random.Random(9)
    df = make_transitions_df(
        spark, [rng.choices("abcdefgh", k=rng.randint(1, 60)) for _ in range(700)]
    )
    assignments = []
    for batch_size in ("200", "10000"):
        settings({"spark.sql.execution.arrow.maxRecordsPerBatch": batch_size})
        assignments.append(
            sorted(fit_markov_mixture(df, "id", 4).assign(df, "id").collect())
        )
    assert assignments[0] == assignments[1]


def test_fit_raises_on_non_convergence_or_too_many_transition_types(spark):
    transitions_df = make_transitions_df(spark, ["ab", "ba"])
    with pytest.raises(ClusterConvergenceError):
        fit_markov_mixture(transitions_df, "id", 2, soft_passes=0, max_hard_passes=1)
    with pytest.raises(ValueError, match="kinds of step"):
        fit_markov_mixture(transitions_df, "id", 2, max_kinds=3)


def test_forecast_preserves_seasonal_peak_magnitude(spark):
    rows = [
        ("p", "s", month, 1000.0 if month % 12 == 11 else 100.0) for month in range(48)
    ]
    history_df = create_local_df(
        spark, rows, "pool string, series string, month int, value double"
    )
    for row in forecast(history_df, "series", "pool", 12).collect():
        assert row.forecast == pytest.approx(
            1000 if row.month % 12 == 11 else 100, rel=0.2
        )


def test_forecast_captures_trend_and_seasonality_and_handles_short_series(spark):
    def true_value(month):
        return (100 + month) * (1 + 0.3 * math.sin(month * math.pi / 6))

    rows = [("p", "long", month, true_value(month)) for month in range(48)]
    rows += [
        ("q", "single", 47, 5.0),
        ("r", "refunds", 46, -1.0),
        ("r", "refunds", 47, -9.0),
    ]
    history_df = create_local_df(
        spark, rows, "pool string, series string, month int, value double"
    )
    predictions = forecast(history_df, "series", "pool", horizon=12).collect()
    assert len(predictions) == 36
    for row in predictions:
        expected = {"long": true_value(row.month), "single": 5, "refunds": 0}[
            row.series
        ]
        assert row.forecast == pytest.approx(expected, rel=0.1)
