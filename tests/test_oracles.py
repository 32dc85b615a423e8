"""Spark jobs compared with the same questions written as DuckDB SQL."""

import os

import pytest

import stintwise
from stintwise.jobs import quality, results
from stintwise.jobs import features
from tests.oracle import assert_same, bind

PKG = os.path.dirname(stintwise.__file__)


def sql(rel):
    with open(os.path.join(PKG, rel)) as f:
        return f.read()


def lap_features_sql():
    wide = bind("clean", sql("operators/clean_laps.sql"), sql("operators/lap_feature_table.sql"))
    return bind("lap_table", wide, sql("operators/lap_features.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clean_laps_matches_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(features.clean_laps(spark, root), root, sql("operators/clean_laps.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lap_features_match_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(features.lap_features(spark, root), root, lap_features_sql())


from stintwise.jobs import training


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_driver_directory_matches_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(results.driver_directory(spark, root), root,
                bind("career", sql("operators/career_stats.sql"),
                     sql("operators/driver_directory.sql")))


QUALITY = [
    ("validation_suites", quality.validation_suites, "operators/validation_suites.sql"),
    ("quality_score", quality.quality_score, "operators/quality_score.sql"),
]


@pytest.mark.parametrize("name,job,rel", QUALITY, ids=[c[0] for c in QUALITY])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quality_jobs_match_sql(spark, data_dir, name, job, rel, scale):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql(rel))


REPORTS = [
    ("anomaly_report", quality.anomaly_report, "operators/anomaly_report.sql"),
    ("slice_stats", quality.slice_stats, "operators/slice_stats.sql"),
]


@pytest.mark.parametrize("name,job,rel", REPORTS, ids=[c[0] for c in REPORTS])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_reports_match_sql(spark, data_dir, name, job, rel, scale):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql(rel))


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_result_features_match_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(results.result_features(spark, root), root, sql("operators/result_features.sql"))


@pytest.mark.parametrize("name,job", [("profile_columns", quality.profile_columns),
                                      ("profile_top_values", quality.profile_top_values)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_profiles_match_sql(spark, data_dir, name, job, scale):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql(f"operators/{name}.sql"))


def lap_table_sql(rel):
    wide = bind("clean", sql("operators/clean_laps.sql"), sql("operators/lap_feature_table.sql"))
    return bind("lap_table", wide, sql(rel))


@pytest.mark.parametrize("name,job", [("lap_deltas", features.lap_deltas),
                                      ("lap_positions", features.lap_positions),
                                      ("safety_car_laps", features.safety_car_laps)])
@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_lap_subsets_match_sql(spark, data_dir, name, job, scale):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, lap_table_sql(f"operators/{name}.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_era_standardize_matches_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(features.era_standardize(spark, root), root,
                bind("clean", sql("operators/clean_laps.sql"), sql("operators/era_standardize.sql")))


PLAIN = [
    ("stint_features", features.stint_features, "operators/stint_features.sql"),
    ("sanitize_records", results.sanitize_records, "operators/sanitize_records.sql"),
    ("training_readiness", training.training_readiness, "operators/training_readiness.sql"),
]


@pytest.mark.parametrize("name,job,rel", PLAIN, ids=[c[0] for c in PLAIN])
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_plain_jobs_match_sql(spark, data_dir, name, job, rel, scale):
    root = os.path.join(data_dir, scale)
    assert_same(job(spark, root), root, sql(rel))


BASE_BOUND = [
    ("context_features", training.context_features, "operators/context_features.sql"),
    ("lap_sequences", training.lap_sequences, "operators/lap_sequences.sql"),
    ("feature_standardize", training.feature_standardize, "operators/feature_standardize.sql"),
    ("date_split", training.date_split, "operators/date_split.sql"),
]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_season_split_and_rebalance_match_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(training.season_split(spark, root), root,
                bind("rf", sql("operators/result_features.sql"), sql("operators/season_split.sql")))
    assert_same(features.rebalance_weights(spark, root), root,
                bind("clean", sql("operators/clean_laps.sql"),
                     sql("operators/rebalance_weights.sql")))
    assert_same(quality.freshness_report(spark, root), root, sql("operators/freshness_report.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_training_lap_filter_matches_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(features.training_lap_filter(spark, root), root,
                sql("operators/training_lap_filter.sql"))


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_dataset_manifest_matches_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    laps = bind("clean", sql("operators/clean_laps.sql"), sql("operators/lap_feature_table.sql"))
    query = bind("lap_table", laps, bind("rf", sql("operators/result_features.sql"),
                                         sql("operators/dataset_manifest.sql")))
    assert_same(training.dataset_manifest(spark, root), root, query)


@pytest.mark.parametrize("scale", ["sf0.01", "odd", "sf0.1"])
def test_record_contracts_and_bias_match_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(quality.record_contracts(spark, root), root, sql("operators/record_contracts.sql"))
    assert_same(quality.bias_findings(spark, root), root,
                bind("slices", sql("operators/slice_stats.sql"), sql("operators/bias_findings.sql")))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_interpolate_gaps_match_sql(spark, data_dir, scale):
    root = os.path.join(data_dir, scale)
    assert_same(features.interpolate_gaps(spark, root), root, sql("operators/interpolate_gaps.sql"))
