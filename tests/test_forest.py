"""Test random forests on synthetic data with a known signal, and forest queries on the sample tables."""

import math
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, when

from platmark import Rules, Sources, Workspace
from platmark.functions.columns import assemble_features
from platmark.models import selection, storage, trees
from platmark.models.binning import fit_grid
from platmark.models.blocks import example_dtype
from platmark.models.classifier import fit_classifier
from platmark.models.forest import ForestSettings, fit_forest
from platmark.models.importance import (
    permutation_importance,
    rank_features,
    with_permuted_features,
)
from platmark.models.linear import fit_linear
from platmark.models.selection import eliminate_features
from platmark.models.shallow_forest import fit_shallow_forest
from platmark.plans import forest_study
from platmark.plans.dataset import Dataset, ModelConfig
from platmark.plans.features import PARTLY_ENRICHED, build_enriched_table
from platmark.queries import forest as queries
from platmark.queries import linear, training
from platmark.queries.inputs import QueryConfig
from tests import brute_force
from tests.effort import measure_shuffle
from tests.helpers import assert_rows_equal, make_numeric_df

pytestmark = pytest.mark.usefixtures("shared_builds")

SMALL_FOREST_SETTINGS = ForestSettings(trees=24)
FEATURES = ["signal", "flag", "noise", "flat"]


def make_synthetic_df(spark, num_rows, seed=0):
    rng = np.random.default_rng(seed)
    signal = rng.random(num_rows)
    flag = rng.integers(2, size=num_rows)
    noise = rng.random(num_rows)
    y = 5 * np.sin(6 * signal) + 3 * flag + rng.normal(scale=0.5, size=num_rows)
    return make_numeric_df(
        spark, signal=signal, flag=flag, noise=noise, flat=np.ones(num_rows), y=y
    )


def compute_holdout_r2(spark, forest):
    scored = forest.predict(make_synthetic_df(spark, 500, seed=9), ["y"]).toPandas()
    return brute_force.r2(scored.y, scored.predicted)


def test_out_of_bag_score_estimates_holdout_accuracy(spark):
    df = make_synthetic_df(spark, 600)
    forest = fit_forest(df, FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS)
    scored = forest.score(df, ["y"]).toPandas().dropna()
    oob_r2 = brute_force.r2(scored.y, scored.oob_predicted)
    assert 0.95 < oob_r2 == pytest.approx(compute_holdout_r2(spark, forest), abs=0.01)
    assert oob_r2 < brute_force.r2(scored.y, scored.predicted)


@pytest.mark.parametrize(
    "settings", [SMALL_FOREST_SETTINGS, replace(SMALL_FOREST_SETTINGS, task_cells=400)]
)
def test_out_of_bag_prediction_has_no_label_leakage(spark, settings):
    is_outlier = col("geoid") == "0000007"
    df = make_synthetic_df(spark, 150).withColumn(
        "y", when(is_outlier, 1e6).otherwise(col("y"))
    )
    forest = fit_forest(df, FEATURES, "geoid", "y", settings)
    scored = forest.score(df.where(is_outlier), []).first()
    assert (
        scored.oob_trees > 0
        and abs(scored.oob_predicted) < 10
        and scored.predicted > 1e5
    )


def test_trees_are_independent_of_task_size_and_partitioning(spark):
    df = make_synthetic_df(spark, 3_000)
    settings = replace(SMALL_FOREST_SETTINGS, split_features="third")
    baseline_forest = fit_forest(df.coalesce(1), FEATURES, "geoid", "y", settings)
    repartitioned_forest = fit_forest(
        df.repartition(7), FEATURES, "geoid", "y", replace(settings, task_cells=2_400)
    )
    assert [tree.tobytes() for tree in repartitioned_forest.members.values()] == [
        tree.tobytes() for tree in baseline_forest.members.values()
    ]


def test_training_rows_are_not_shuffled_once_per_tree(spark):
    df = make_synthetic_df(spark, 20_000)
    settings = ForestSettings(max_depth=3)
    shuffle_metrics = measure_shuffle(
        spark, lambda: fit_forest(df, FEATURES, "geoid", "y", settings)
    )
    shuffle_amplification = shuffle_metrics.bytes / (
        20_000 * example_dtype(len(FEATURES)).itemsize
    )
    assert 0 < shuffle_amplification < 10 + 2 * spark.sparkContext.defaultParallelism


def test_tree_size_is_limited_only_by_max_depth_at_any_row_count(spark):
    df = make_synthetic_df(spark, 20_000)
    mean_node_counts = []
    for num_rows in (4_096, 4_097, 20_000):
        subset_df = df.where(col("geoid") < f"{num_rows:07d}")
        fitted_trees = fit_forest(
            subset_df, FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS
        ).members.values()
        depths = {int(tree["place"].max()).bit_length() - 1 for tree in fitted_trees}
        assert depths == {SMALL_FOREST_SETTINGS.max_depth}
        mean_node_counts.append(np.mean([len(tree) for tree in fitted_trees]))
    assert (
        mean_node_counts[0] == pytest.approx(mean_node_counts[1], rel=0.03)
        and mean_node_counts[2] > mean_node_counts[1]
    )


@pytest.mark.parametrize("low", [1.0, math.nextafter(1, 2), -1e-300, 1.7e308])
def test_adjacent_doubles_map_to_separate_bins(spark, low):
    values = [low] * 999 + [math.nextafter(low, math.inf)]
    grid = fit_grid(
        make_numeric_df(spark, x=values).selectExpr(
            "0D AS label", "array(x, -x) AS features"
        )
    )
    assert list(grid.edges[0].searchsorted(values[-2:])) == [0, 1]
    assert list(grid.edges[1].searchsorted(-np.array(values[-2:]))) == [1, 0]


def test_shallow_forest_is_independent_of_partitioning(spark):
    df = make_synthetic_df(spark, 1_500)
    baseline_forest, repartitioned_forest = (
        fit_shallow_forest(df.repartition(n), FEATURES, "y", 3, SMALL_FOREST_SETTINGS)
        for n in (1, 4)
    )
    assert_rows_equal(
        baseline_forest.predict(df, ["geoid"]),
        repartitioned_forest.predict(df, ["geoid"]),
    )


def test_shallow_forest_on_large_input_matches_mllib_without_calling_its_fit(
    spark, monkeypatch
):
    df = make_synthetic_df(spark, 60_000)
    df = df.union(df.where("signal < 0.1"))
    # A feature subset fraction of 1.0 also uses every feature, but delegates fitting to MLlib.
    mllib_forest = fit_shallow_forest(
        df, FEATURES, "y", 6, SMALL_FOREST_SETTINGS, "1.0"
    )
    assert mllib_forest.model.getNumTrees == SMALL_FOREST_SETTINGS.trees
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("fitted row by row")
    )
    forest = fit_shallow_forest(
        df.repartition(3), FEATURES, "y", 6, SMALL_FOREST_SETTINGS
    )
    holdout_df = make_synthetic_df(spark, 2_000, seed=9)
    assert_rows_equal(
        forest.predict(holdout_df, ["geoid"]),
        mllib_forest.predict(holdout_df, ["geoid"]),
    )


def test_models_round_trip_through_storage(spark, workspace):
    df = make_synthetic_df(spark, 100)
    forest = fit_forest(df, FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS)
    linear_model = fit_linear(df, FEATURES, "y")
    storage.save_forest(forest, workspace["forest"])
    storage.save_linear(linear_model, workspace["line"])
    loaded_forest = storage.load_forest(workspace["forest"])
    assert_rows_equal(
        loaded_forest.score(df, ["geoid"]), forest.score(df, ["geoid"]), 0
    )
    assert storage.load_linear(workspace["line"]) == linear_model


def test_predict_does_not_draw_bootstrap_samples(spark, monkeypatch):
    df = make_synthetic_df(spark, 100)
    forest = fit_forest(df, FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS)
    expected = forest.score(df, ["geoid"]).select("geoid", "predicted").collect()
    monkeypatch.delattr(trees, "bootstrap_weights")
    assert_rows_equal(forest.predict(df, ["geoid"]), expected, 0)


def test_identical_feature_rows_exceeding_task_size_form_one_leaf(spark):
    df = make_numeric_df(
        spark, x=[0] * 400 + [*range(1, 41)], y=[0, 2] * 200 + [9] * 40
    )
    forest = fit_forest(
        df, ["x"], "geoid", "y", replace(SMALL_FOREST_SETTINGS, task_cells=100)
    )
    assert_rows_equal(forest.predict(df, []).distinct(), [(1.0,), (9.0,)], 0.05)


def test_forest_is_independent_of_row_and_feature_order(spark):
    df = make_synthetic_df(spark, 200)
    baseline = fit_forest(df.coalesce(1), FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS)
    reordered = fit_forest(
        df.repartition(5), FEATURES[-2::-1], "geoid", "y", SMALL_FOREST_SETTINGS
    )
    reseeded = fit_forest(
        df, FEATURES, "geoid", "y", replace(SMALL_FOREST_SETTINGS, seed=1)
    )
    assert_rows_equal(baseline.score(df, ["geoid"]), reordered.score(df, ["geoid"]), 0)
    assert baseline.predict(df, []).collect() != reseeded.predict(df, []).collect()


def test_single_row_is_predicted_but_never_out_of_bag(spark):
    df = make_numeric_df(spark, x=[1], y=[7])
    forest = fit_forest(df, ["x"], "geoid", "y", SMALL_FOREST_SETTINGS)
    assert_rows_equal(forest.score(df, []), [(7.0, 0, None)])


@pytest.mark.parametrize(
    "columns", [{"x": [1, None], "y": [1, 2]}, {"x": [1, 2], "y": [1, None]}]
)
def test_null_feature_or_label_raises(spark, columns):
    with pytest.raises(Exception, match="a forest needs finite"):
        fit_forest(
            make_numeric_df(spark, **columns),
            ["x"],
            "geoid",
            "y",
            SMALL_FOREST_SETTINGS,
        )


def test_each_repeat_is_a_different_permutation_of_all_rows(spark):
    examples_df = spark.range(2_000).selectExpr("id AS key", "array(id) AS features")
    pairs_df = with_permuted_features(examples_df, 2_000, seed=1, repeats=3).selectExpr(
        "repeat", "key", "donor[0]"
    )
    pairs = pairs_df.collect()
    expected_counts = Counter(
        (repeat, key) for repeat in range(3) for key in range(2_000)
    )
    assert Counter((repeat, donor) for repeat, _, donor in pairs) == expected_counts
    assert len({(key, donor) for _, key, donor in pairs}) > 5_950


def test_elimination_retains_features_with_positive_importance(spark):
    df = make_synthetic_df(spark, 300)
    first_round, last_round = eliminate_features(
        df, FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS, repeats=3
    )
    assert [entry.feature for entry in first_round.ranking] == FEATURES
    assert first_round.ranking[-1].importance == 0
    (refitted,) = eliminate_features(
        df, FEATURES[:-1], "geoid", "y", SMALL_FOREST_SETTINGS, repeats=3
    )
    assert_rows_equal(last_round.ranking, refitted.ranking)
    assert (last_round.train_r2, last_round.oob_r2) == pytest.approx(
        (refitted.train_r2, refitted.oob_r2)
    )

    forest = fit_forest(df, FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS)
    holdout_ranking = permutation_importance(
        forest, make_synthetic_df(spark, 300, seed=5), "geoid", "y", seed=1
    )
    assert (
        abs({entry.feature: entry.importance for entry in holdout_ranking}["noise"])
        < 0.005
    )


def test_elimination_refits_after_dropping_a_feature_in_use(spark, monkeypatch):
    def fake_permutation_importance(forest, *_):
        return rank_features({name: float(name != "noise") for name in forest.features})

    monkeypatch.setattr(
        selection, "permutation_importance", fake_permutation_importance
    )
    first_round, last_round = eliminate_features(
        make_synthetic_df(spark, 100), FEATURES, "geoid", "y", SMALL_FOREST_SETTINGS
    )
    assert len(last_round.ranking) == 3 and last_round.oob_r2 != first_round.oob_r2


def test_elimination_stops_when_no_feature_has_positive_importance(spark):
    (result,) = eliminate_features(
        make_synthetic_df(spark, 30), ["signal"], "geoid", "flat", SMALL_FOREST_SETTINGS
    )
    assert (result.ranking, result.train_r2, result.oob_r2) == (
        [("signal", 0, 1)],
        None,
        None,
    )


@pytest.mark.parametrize(
    ("labels", "expected"), [([1, 1], (1.0, 1)), ([0, 0], (0.0, 0))]
)
def test_classifier_trained_on_single_class_predicts_that_class(
    spark, labels, expected
):
    df = make_numeric_df(spark, x=[1, 2], y=labels)
    assert_rows_equal(
        fit_classifier(df, ["x"], "y", SMALL_FOREST_SETTINGS).predict(df, []),
        [expected] * 2,
    )


def test_holdout_labels_do_not_leak_into_training(built, data_dir):
    dataset = Dataset.load(built(data_dir))
    sales = when(dataset.split.side() == "train", col("sales")).otherwise(1e9)
    altered = replace(dataset, table=dataset.table.withColumn("sales", sales))
    baseline, refitted = (
        forest_study.fit_sales_forest(d, dataset.features, SMALL_FOREST_SETTINGS)
        for d in (dataset, altered)
    )
    assert_rows_equal(dataset.predictions(baseline), dataset.predictions(refitted), 0)


def test_attribute_without_share_columns_raises(built, data_dir):
    with pytest.raises(ValueError, match="no shares of apparelmensbigtall"):
        forest_study.fit_sales_forest(Dataset.load(built(data_dir)))


def test_unknown_share_column_raises(built, data_dir):
    with pytest.raises(ValueError, match="no column named 'gardening_MAYBE'"):
        forest_study.fit_sales_forest(
            Dataset.load(built(data_dir)).enriched(), ["gardening_MAYBE"]
        )


def test_rules_seed_propagates_to_forest_settings(built, data_dir):
    assert Dataset.load(built(data_dir), Rules(seed=7)).forest_settings.seed == 7


def test_profiling_only_default_attributes_gives_the_same_features(
    spark, built, spoilt_dir
):
    sources = Sources.from_folder(spark, spoilt_dir)
    partial_workspace = Workspace.scratch(spark)
    build_enriched_table(
        sources, partial_workspace, attributes=forest_study.FOREST_ATTRIBUTES
    )
    assert partial_workspace["enriched_table"].latest() is None
    partial_dataset = Dataset.load(partial_workspace).enriched(PARTLY_ENRICHED)
    full_dataset = Dataset.load(built(spoilt_dir)).enriched()
    features = forest_study.get_default_features(full_dataset)
    assert (
        forest_study.get_default_features(partial_dataset) == features
        and len(partial_dataset.features) < 100
    )
    assert_rows_equal(
        assemble_features(partial_dataset.table, features, ["geoid"]),
        assemble_features(full_dataset.table, features, ["geoid"]),
    )


def test_predictions_evaluation_and_model_comparison_are_consistent(spark, data_dir):
    scored = queries.forest_predictions(spark, data_dir).toPandas()
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert scored.predicted.between(train.actual.min(), train.actual.max()).all()
    assert brute_force.r2(train.actual, train.predicted) > 0.6
    assert test.predicted.corr(test.actual) > 0

    forest_metrics = [
        (
            "forest",
            len(train),
            len(test),
            *brute_force.exam(test.actual, test.predicted),
        )
    ]
    assert_rows_equal(queries.forest_final_exam(spark, data_dir), forest_metrics)
    all_metrics = [
        *linear.linear_final_exam(spark, data_dir).collect(),
        *forest_metrics,
    ]
    assert_rows_equal(
        training.compare_models(spark, data_dir).drop("n_features"), all_metrics
    )

    leakage_metrics = (
        training.exam_optimism(spark, data_dir).toPandas().set_index("fitted_on")
    )
    assert_rows_equal(leakage_metrics.loc["train"].itertuples(index=False), all_metrics)
    assert (
        leakage_metrics.r2["test"].to_numpy() > leakage_metrics.r2["train"].to_numpy()
    ).all()


def test_out_of_bag_query(spark, data_dir, cities):
    scored = queries.forest_oob_score(spark, data_dir).toPandas()
    assert set(scored.geoid) <= set(cities.geoid[cities.split == "train"])
    assert 68 < scored.oob_trees.mean() < 79
    (reported_r2,) = set(scored.oob_r2)
    assert (
        0.05
        < reported_r2
        == pytest.approx(brute_force.r2(scored.actual, scored.oob_predicted))
    )


def test_importance_query_ranks_known_signal_features_highly(spark, data_dir):
    ranking = (
        queries.forest_permutation_importance(spark, data_dir)
        .toPandas()
        .set_index("feature")
    )
    assert sorted(ranking["rank"]) == [*range(1, len(ranking) + 1)]
    worst_signal_rank = ranking["rank"][["percsublot", "popgrowth2010"]].max()
    assert (
        worst_signal_rank <= 10
        and worst_signal_rank < ranking["rank"].filter(like="grandchildren").min()
    )
    assert list(ranking.unhelpful) == list(ranking.importance <= 0)


def test_evaluation_uses_features_retained_by_elimination_query(spark, built, data_dir):
    dataset = Dataset.load(built(data_dir)).enriched()
    history = queries.forest_feature_elimination(spark, data_dir).toPandas()
    remaining = set(dataset.features)
    for _, round_pdf in history.groupby("round"):
        assert set(round_pdf.feature) == remaining
        assert (round_pdf.train_r2 > round_pdf.oob_r2).all() and (
            round_pdf.oob_r2 > 0
        ).all()
        remaining = set(round_pdf.feature[~round_pdf.dropped])
    assert not round_pdf.dropped.any() and {"percsublot", "popgrowth2010"} <= remaining

    metrics = forest_study.evaluate_selected_features(dataset).first()
    assert (metrics.model, metrics.n_features) == ("forest_selected", len(remaining))
    assert metrics.mae >= abs(metrics.bias) and metrics.r2 > 0


def test_selected_feature_evaluation_runs_feature_selection(spark, small_dir):
    config = QueryConfig(models=ModelConfig(forest=SMALL_FOREST_SETTINGS))
    metrics = queries.forest_selected_exam(spark, small_dir, config).first()
    baseline_metrics = queries.forest_final_exam(spark, small_dir, config).first()
    assert (metrics.n_train, metrics.n_test) == (
        baseline_metrics.n_train,
        baseline_metrics.n_test,
    )
    assert 0 < metrics.n_features < 500 and metrics.mae >= abs(metrics.bias)


def test_high_performing_markets_get_higher_probabilities(spark, data_dir, cities):
    scored = queries.performer_classifier(spark, data_dir).toPandas().merge(cities)
    assert len(scored) == len(cities) and list(scored.performer) == list(
        scored.sales >= 20
    )
    assert list(scored.predicted) == list(scored.probability >= 0.5)
    test = scored[scored.split == "test"]
    positive_probs, negative_probs = (
        test.probability[test.performer == label].to_numpy() for label in (1, 0)
    )
    assert np.mean(positive_probs[:, None] > negative_probs) > 0.6


def test_parcel_forest_halves_mae_of_mean_baseline(spark, data_dir):
    scored = queries.parcel_value_forest(spark, data_dir).toPandas()
    splits = training.parcel_stable_split(spark, data_dir).toPandas()
    assert len(scored.merge(splits)) == len(scored)
    train = scored[scored.split == "train"]
    test = scored[scored.split == "test"]
    assert scored.predicted.between(train.actual.min(), train.actual.max()).all()
    baseline_mae = abs(test.actual - train.actual.mean()).mean()
    assert abs(test.actual - test.predicted).mean() <= baseline_mae / 2
