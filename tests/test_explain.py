"""Check attributions against brute-force Shapley values, and reports against pandas."""

import itertools
import json
import math
import random
from collections import Counter
from dataclasses import replace

import pandas as pd
import pyarrow as pa
import pytest

from stayfold.explain import attribution, underpricing
from stayfold.kernels.shapley import make_batch_explainer, compute_expected_score
from stayfold.kernels.trees import Ensemble, ModelInput, Node
from stayfold.models.quotes import price_quotes, price_request_features
from stayfold.sources.inputs import read_input


def conditional_expectation(
    tree: tuple[Node, ...], node_index: int, known_inputs: dict[str, float]
) -> float:
    node = tree[node_index]
    if node.input_name is None:
        return node.leaf_value
    children = (node.left_child, node.right_child)
    if node.input_name in known_inputs:
        return conditional_expectation(
            tree, children[known_inputs[node.input_name] > node.threshold], known_inputs
        )
    return (
        sum(
            conditional_expectation(tree, child, known_inputs) * tree[child].cover
            for child in children
        )
        / node.cover
    )


def brute_force_shapley_values(
    ensemble: Ensemble, row: dict[str, float]
) -> list[float]:
    """Compute Shapley values by enumerating every subset of each tree's split features."""
    totals = Counter()
    for tree in ensemble.trees:
        names = sorted({node.input_name for node in tree} - {None})
        subsets = (
            s
            for size in range(len(names) + 1)
            for s in itertools.combinations(names, size)
        )
        subset_values = {
            frozenset(s): conditional_expectation(
                tree, 0, {name: row[name] for name in s}
            )
            for s in subsets
        }
        for subset, value in subset_values.items():
            for name in subset:
                weight = 1 / (len(names) * math.comb(len(names) - 1, len(subset) - 1))
                totals[name] += weight * (value - subset_values[subset - {name}])
    return [totals[model_input.name] for model_input in ensemble.inputs]


def random_tree(rng: random.Random, depth: int) -> tuple[Node, ...]:
    """Build a random tree. A path may split on a feature repeatedly, even with contradictory conditions."""
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(
            Node(None, None, None, None, rng.uniform(-9, 9), rng.randint(1, 500))
        )
        if remaining_depth and rng.random() < 0.85:
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            cover = nodes[left].cover + nodes[right].cover
            name = rng.choice("abcdefg")
            threshold = rng.randint(0, 3)
            nodes[node_index] = Node(name, threshold, left, right, None, cover)
        return node_index

    build_subtree(depth)
    return tuple(nodes)


@pytest.fixture(scope="module")
def holdout(spark, small_data):
    return attribution.load_holdout_and_model(spark, small_data)


@pytest.fixture(scope="module")
def attributions(spark, small_data, holdout) -> pd.DataFrame:
    """Return holdout attributions with price and price gap, sorted by booking and model input order."""
    holdout_df, champion = holdout
    prices_df = holdout_df.selectExpr("booking_id", "double(price_per_night) AS price")
    pdf = (
        attribution.price_attribution(spark, small_data)
        .join(prices_df, "booking_id")
        .toPandas()
    )
    return pdf.assign(
        gap=pdf.predicted_price - pdf.price,
        is_under=pdf.price < 0.9 * pdf.predicted_price,
        input_no=pdf.input_name.map(champion.input_names.index),
    ).sort_values(["booking_id", "input_no"])


@pytest.mark.parametrize("depth", [0, 1, 3, 6, 8])
def test_random_tree_attributions_match_shapley_values(depth):
    rng = random.Random(depth)
    inputs = tuple(ModelInput(name, name, None, 0.0) for name in "abcdefgh")
    ensemble = Ensemble(5.0, inputs, tuple(random_tree(rng, depth) for _ in range(4)))
    rows = [
        {model_input.name: float(rng.randint(0, 4)) for model_input in inputs}
        for _ in range(12)
    ]
    batch = pa.array(
        [
            {model_input.field: row[model_input.name] for model_input in inputs}
            for row in rows
        ]
    )

    expected_score = 5 + sum(
        conditional_expectation(tree, 0, {}) for tree in ensemble.trees
    )
    assert compute_expected_score(ensemble) == pytest.approx(expected_score)
    for row, result in zip(rows, make_batch_explainer(ensemble)(batch).to_pylist()):
        assert result["attributions"] == pytest.approx(
            brute_force_shapley_values(ensemble, row), abs=1e-10
        )
        assert result["score"] == pytest.approx(
            5 + sum(conditional_expectation(t, 0, row) for t in ensemble.trees)
        )


def test_champion_attributions_match_shapley_values(holdout, attributions):
    holdout_df, champion = holdout
    assert len(attributions) == holdout_df.count() * len(champion.input_names)
    for row in holdout_df.orderBy("bathrooms", "booking_id").take(2):
        inputs = {
            name: (
                float(row[feature] == category)
                if category is not None
                else float(fill_value if row[feature] is None else row[feature])
            )
            for name, feature, category, fill_value in champion.ensemble.inputs
        }
        actual = attributions[attributions.booking_id == row.booking_id].attribution
        assert list(actual) == pytest.approx(
            brute_force_shapley_values(champion.ensemble, inputs), abs=1e-9
        )


def test_global_drivers_are_ranked_by_mean_absolute_attribution(
    spark, small_data, attributions
):
    expected_drivers = (
        attributions.attribution.abs()
        .groupby(attributions.input_name)
        .mean()
        .nlargest(10)
    )
    actual_pdf = (
        underpricing.global_price_drivers(spark, small_data)
        .orderBy("row_no")
        .toPandas()
    )
    assert list(actual_pdf.input_name) == list(expected_drivers.index)
    assert list(actual_pdf.mean_abs_attribution) == pytest.approx(
        list(expected_drivers)
    )


def test_diagnosis_ranks_drivers_for_underpriced_cohort(
    spark, small_data, attributions, tmp_path
):
    cohort_pdf = attributions[attributions.is_under]
    actual_pdf = underpricing.underpriced_price_drivers(
        spark, small_data, str(tmp_path)
    ).toPandas()
    measures = {
        "mean_signed": cohort_pdf.attribution,
        "mean_absolute": cohort_pdf.attribution.abs(),
    }
    for measure, contributions in measures.items():
        expected_drivers = (
            contributions.groupby(cohort_pdf.input_name).mean().nlargest(10)
        )
        ranked_pdf = actual_pdf[actual_pdf.measure == measure].sort_values("row_no")
        assert list(ranked_pdf.input_name) == list(expected_drivers.index)
        assert list(ranked_pdf.driver_value) == pytest.approx(list(expected_drivers))

    (summary_file,) = tmp_path.glob("diagnosis/summary/*/*.json")
    summary = json.loads(summary_file.read_text())
    for stats in (summary, actual_pdf.iloc[0]):
        assert stats["underpriced_count"] == cohort_pdf.booking_id.nunique()
        assert stats["underpriced_pct"] == round(attributions.is_under.mean(), 4)
        assert stats["mean_gap"] == round(cohort_pdf.gap.mean(), 2)
    assert summary["base_price"] == cohort_pdf.base_price.iloc[0]
    assert (len(summary["top_inputs"]), len(summary["case_studies"])) == (10, 30)


def test_case_studies_list_top_and_bottom_drivers_for_largest_gaps(
    spark, small_data, attributions
):
    underpriced_pdf = attributions[attributions.is_under].drop_duplicates("booking_id")
    largest_gaps_pdf = underpriced_pdf.sort_values(
        ["gap", "booking_id"], ascending=[False, True]
    ).head(3)
    expected_rows = []
    for case_no, booking_id in enumerate(largest_gaps_pdf.booking_id, 1):
        booking_pdf = attributions[attributions.booking_id == booking_id]
        for direction, select_extremes in (
            ("down", booking_pdf.nsmallest),
            ("up", booking_pdf.nlargest),
        ):
            for row_no, row in enumerate(
                select_extremes(5, "attribution").itertuples(), 1
            ):
                fields = (round(row.gap, 2), row.input_name, round(row.attribution, 2))
                expected_rows.append((case_no, direction, row_no, booking_id, *fields))
    actual_df = underpricing.underpriced_case_studies(spark, small_data)
    assert (
        sorted(actual_df.drop("listing_id", "price_per_night").collect())
        == expected_rows
    )


def test_diagnosis_is_empty_without_underpriced_bookings(holdout, tmp_path):
    holdout_df, champion = holdout
    overpriced_df = holdout_df.withColumn(
        "price_per_night", holdout_df.price_per_night + 100_000
    )
    diagnosis = underpricing.diagnose_underpricing(
        overpriced_df, champion, str(tmp_path)
    )
    assert underpricing.get_top_cohort_drivers(diagnosis).isEmpty()


def test_quote_explanations_filter_and_rank_attributions_by_magnitude(
    spark, small_data, holdout
):
    _, champion = holdout
    requests_df = read_input(spark, small_data, "price_requests").distinct()
    quoted_df = requests_df.join(price_quotes(spark, small_data), "request_id", "semi")
    expected_rows = []
    for row in attribution.with_attributions(
        price_request_features(quoted_df), champion
    ).collect():
        contributions = zip(champion.input_names, row.attributions)
        drivers = [(name, value) for name, value in contributions if abs(value) >= 0.05]
        drivers.sort(key=lambda pair: -abs(round(pair[1], 2)))
        net_effect = round(row.predicted_price - row.base_price, 2)
        for row_no, (name, value) in enumerate(drivers, 1):
            direction = "Increases Price" if value > 0 else "Reduces Price"
            expected_rows.append(
                (row.request_id, name, round(value, 2), direction, row_no, net_effect)
            )
    actual_df = attribution.price_quote_explanations(spark, small_data)
    assert sorted(actual_df.collect()) == sorted(expected_rows)
