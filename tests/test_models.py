"""Tests that the models outperform their baselines on held-out days and handle small datasets and edge cases."""

import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from aerostrata.ml import (
    classifier,
    clustering,
    drift,
    explanation,
    forecast,
    registry,
    regression,
    tuning,
)
from aerostrata.plans import feeds, silver
from aerostrata.plans.datasets import Datasets
from aerostrata.sql import build_definition_query
from tests.comparison import get_data_folder, records, run_sql, collect_sorted_tuples
from tests.made_up import flight, format_feed_timestamp, write_extracts


def table(rows):
    return pd.DataFrame(records(rows))


def squared_error(actual, predicted):
    return ((actual - predicted) ** 2).mean()


@pytest.fixture(scope="module")
def extracts():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="module")
def trained(spark, extracts):
    """Return a lakehouse with a saved classifier, along with the scores for its input rows."""
    lake = Datasets(spark, extracts).lake_with_bronze(*feeds.EVENT_FEEDS, feeds.ROUTES)
    silver.rebuild(lake)
    return lake, table(classifier.delay_classifier(spark, lake.root))


def test_classifier_outperforms_base_rate_on_held_out_week(trained, extracts):
    lake, scores = trained
    features = table(
        run_sql(extracts, build_definition_query("flight_delay_features"))
    ).dropna(subset="scheduled_departure_utc")
    days = features.scheduled_departure_utc.dt.date
    held_out = scores[scores.held_out]
    assert len(scores) == len(features)
    assert sorted(held_out.event_id) == sorted(
        features.event_id[days.isin(sorted(set(days))[-7:])]
    )

    is_delayed = held_out.is_delayed == 1
    auc = (
        held_out.delay_probability.rank()[is_delayed].mean()
        - (is_delayed.sum() + 1) / 2
    ) / (~is_delayed).sum()
    base_rate = scores.is_delayed[~scores.held_out].mean()
    assert auc >= 0.7
    assert squared_error(is_delayed, held_out.delay_probability) < squared_error(
        is_delayed, base_rate
    )
    saved_metrics = dict(
        collect_sorted_tuples(
            lake.table(registry.MODEL_QUALITY).read(), "metric", "value"
        )
    )
    assert saved_metrics["held_out_auc"] == pytest.approx(auc, abs=0.01)


def test_scoring_has_no_target_leakage(spark, trained):
    lake, _ = trained
    model = registry.load(lake, classifier.MODEL_NAME)
    features_df = Datasets(spark, lake.root).delay_features()
    unlabelled_df = features_df.withColumns(
        {
            "delay_minutes": F.lit(None).cast("int"),
            "is_delayed": F.lit(None).cast("int"),
        }
    )
    scores = [
        collect_sorted_tuples(
            classifier.score(model, df), "event_id", "delay_probability"
        )
        for df in (features_df, unlabelled_df)
    ]
    assert scores[0] == scores[1]


def test_classifier_predicts_fifty_percent_without_training_data(spark, awkward):
    probabilities = table(classifier.delay_classifier(spark, awkward)).delay_probability
    assert set(probabilities) == {0.5}


def test_regressor_predicts_zero_without_training_data(spark, awkward):
    assert set(
        table(regression.delay_minutes_regressor(spark, awkward)).predicted_minutes
    ) == {0.0}


def test_feature_contributions_sum_to_centred_log_odds_per_flight(spark, trained):
    lake, _ = trained
    features_df = Datasets(spark, lake.root).delay_features()
    scores = table(
        classifier.score(registry.load(lake, classifier.MODEL_NAME), features_df)
    )
    log_odds = np.log(scores.delay_probability / (1 - scores.delay_probability))
    expected = (log_odds - log_odds.mean()).groupby(scores.flight_id).mean()

    contributions = table(explanation.delay_feature_importance(spark, lake.root))
    assert contributions.groupby(
        "flight_id"
    ).contribution.sum().to_dict() == pytest.approx(expected.to_dict(), abs=1e-6)
    assert sorted(contributions.feature[contributions.flight_id.isna()]) == sorted(
        classifier.FEATURES
    )


def test_tuning_saves_candidate_with_lowest_error(spark, sample_lake):
    candidates = [
        classifier.Hyperparameters(regularization=100.0),
        classifier.Hyperparameters(regularization=0.01),
    ]
    trials = table(
        tuning.delay_model_tuning(spark, sample_lake.root, candidates, weeks=2)
    )
    latest_fold, previous_fold = (
        trials[trials.weeks_back == week].iloc[0] for week in (0, 1)
    )
    assert (
        latest_fold.training_rows
        == previous_fold.training_rows + previous_fold.held_out_rows
    )
    assert set(trials.regularization[trials.is_best]) == {0.01}
    assert (
        registry.load(sample_lake, classifier.MODEL_NAME).stages[-1].getRegParam()
        == 0.01
    )


def test_regressor_outperforms_mean_baseline(spark, trained):
    predictions = table(regression.delay_minutes_regressor(spark, trained[0].root))
    mean_delay = predictions.delay_minutes[~predictions.held_out].mean()
    assert predictions.predicted_minutes.min() >= 0
    for _, split in predictions.groupby("held_out"):
        baseline_mse = squared_error(split.delay_minutes, mean_delay)
        assert (
            squared_error(split.delay_minutes, split.predicted_minutes)
            <= 0.98 * baseline_mse
        )


def test_weather_coefficients_match_numpy(spark, awkward):
    terms = list(regression.WEATHER_TERMS)
    flights = table(
        run_sql(awkward, build_definition_query("flight_features_as_of"))
    ).dropna(subset=terms)
    expected, *_ = np.linalg.lstsq(
        flights.assign(intercept=1)[["intercept", *terms]], flights.delay_minutes
    )
    coefficients = dict(
        collect_sorted_tuples(
            regression.delay_weather_regression(spark, awkward), "term", "coefficient"
        )
    )
    assert coefficients == pytest.approx(dict(zip(["intercept", *terms], expected)))


def test_forecast_outperforms_historical_mean(spark, trained, extracts):
    forecasts = table(forecast.airport_delay_forecast(spark, trained[0].root))
    flights = table(
        run_sql(extracts, build_definition_query("operated_flights"))
    ).dropna(subset="scheduled_departure_utc")
    flights["day"] = flights.scheduled_departure_utc.dt.date
    history = flights[flights.day < forecasts.flight_date.min()]
    mean_count = (
        (history.delay_minutes > 15)
        .groupby([history.origin_airport, history.day])
        .sum()
        .mean()
    )
    assert forecasts.flight_date.nunique() == 7
    assert forecasts.forecast_count.between(0, forecasts.flight_count).all()
    assert squared_error(
        forecasts.delayed_count, forecasts.forecast_count
    ) <= 0.9 * squared_error(forecasts.delayed_count, mean_count)


def test_routes_are_assigned_to_nearest_centroid(spark, trained):
    routes = table(clustering.route_delay_clusters(spark, trained[0].root))
    profiles = routes[["on_time_share", "moderate_share", "severe_share"]]
    centroids = profiles.groupby(routes.cluster_id).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = distances[np.arange(len(routes)), routes.cluster_id]
    assert list(centroids.index) == [0, 1, 2, 3]
    assert assigned_distances == pytest.approx(distances.min(axis=1))
    assert (assigned_distances**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_one_cluster_per_profile_when_fewer_profiles_than_clusters(spark, tmp_path):
    delays = {"BBB": 0, "CCC": 0, "DDD": 61}
    events = [
        flight(event_id=dest, flight_id=dest, destination_airport=dest, delay_minutes=n)
        for dest, n in delays.items()
    ]
    routes_df = clustering.route_delay_clusters(
        spark, write_extracts(tmp_path, flight_events=events)
    )
    assert collect_sorted_tuples(routes_df, "destination_airport", "cluster_id") == [
        ("BBB", 1),
        ("CCC", 1),
        ("DDD", 0),
    ]


def test_drift_is_flagged_only_for_shifted_feature(spark, tmp_path):
    events = [
        flight(
            event_id=str(day),
            scheduled_departure_utc=format_feed_timestamp(24 * day),
            airline_code="OLD" if day < 7 else "NEW",
        )
        for day in range(14)
    ]
    drift_df = drift.feature_drift(
        spark, write_extracts(tmp_path, flight_events=events)
    )
    expected_psi = 2 * (7.5 / 8 - 0.5 / 8) * np.log(7.5 / 0.5)
    assert collect_sorted_tuples(
        drift_df.where("has_drifted"), "feature", "stability_index"
    ) == [("airline_code", pytest.approx(expected_psi))]


@pytest.mark.parametrize(
    "settings",
    [tuning.CANDIDATES[0], *tuning.CANDIDATES[2:]],
    ids=["plain", "pairs", "bayes"],
)
def test_rare_category_in_high_cardinality_feature_affects_prediction(spark, settings):
    common_df = spark.range(100_000).selectExpr(
        "string(id % 5000) AS origin_airport", "int(id < 20000) AS is_delayed"
    )
    train_df = common_df.union(spark.range(10).selectExpr("'RARE'", "1"))
    constant_features = {
        name: F.lit(1) for name in classifier.FEATURES if name != "origin_airport"
    }
    model = settings.fit(
        classifier.build_training_set(
            train_df.withColumns(constant_features), settings.interactions
        )
    )
    test_df = (
        spark.range(1)
        .select(F.explode(F.lit(["RARE", "7"])).alias("origin_airport"))
        .withColumns(constant_features)
    )
    scores = dict(
        collect_sorted_tuples(
            classifier.score(model, test_df), "origin_airport", "delay_probability"
        )
    )
    assert (
        scores["7"] == pytest.approx(0.2, abs=0.05)
        and scores["RARE"] > scores["7"] + 0.005
    )


def test_explanation_does_not_shuffle_by_flight_and_feature(
    spark, trained, capsys, monkeypatch
):
    lake, _ = trained
    model = registry.load(lake, classifier.MODEL_NAME)
    features_df = Datasets(spark, lake.root).delay_features()
    contributions_df = explanation.explain(model, features_df)
    contributions_df.explain()
    assert not re.search(
        r"hashpartitioning\(flight_id#\d+, feature", capsys.readouterr().out
    )

    ranked = (
        table(contributions_df)
        .fillna("all")
        .sort_values(["importance", "feature"], ascending=[False, True])
    )
    assert (ranked.groupby("flight_id").cumcount() + 1 == ranked.importance_rank).all()
    monkeypatch.setattr(explanation, "CROWDED_FLIGHT_ROWS", 3)
    merged = ranked.merge(
        table(explanation.explain(model, features_df)).fillna("all"),
        "outer",
        ["flight_id", "feature"],
    )
    assert len(merged) == len(ranked) and np.allclose(
        merged.contribution_x, merged.contribution_y
    )


@pytest.fixture
def alike_features(spark):
    """Return two weeks of labelled rows in which every feature except status is constant."""
    df = spark.range(1400).selectExpr(
        "string(id) AS event_id",
        "timestamp_seconds(86400 * (id DIV 100)) AS scheduled_departure_utc",
        "int(id < 700) AS weeks_back",
        "string(id % 2) AS status",
        "int(id % 6 = 0 OR id % 11 = 0) AS is_delayed",
    )
    return df.withColumns(
        {name: F.lit(1) for name in classifier.FEATURES if name != "status"}
    )


def test_trial_metrics_on_aggregated_rows_match_row_level_metrics(
    alike_features, monkeypatch
):
    row_counts = []
    original_quality = classifier.quality
    monkeypatch.setattr(
        classifier,
        "quality",
        lambda df: row_counts.append(df.count()) or original_quality(df),
    )
    (trial,) = tuning.try_on_week(
        alike_features, [classifier.Hyperparameters()], weeks_back=0
    )
    assert row_counts == [6]
    row_scores_df = classifier.score(
        trial.model, alike_features.withColumn("held_out", F.col("weeks_back") == 0)
    )
    assert trial.quality == pytest.approx(
        {**original_quality(row_scores_df), "training_mse": None}
    )


def test_train_and_save_evaluates_aggregated_rows_and_returns_all_rows(
    lake, alike_features, monkeypatch
):
    row_counts = []
    original_quality = classifier.quality
    monkeypatch.setattr(
        classifier,
        "quality",
        lambda df: row_counts.append(df.count()) or original_quality(df),
    )
    scores_df = classifier.train_and_save(lake, alike_features)
    assert row_counts == [8] and scores_df.count() == 1400
    assert dict(
        collect_sorted_tuples(
            lake.table(registry.MODEL_QUALITY).read(), "metric", "value"
        )
    ) == pytest.approx(original_quality(scores_df))
