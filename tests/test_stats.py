import numpy as np
from pyspark.sql import functions as F

from stintwise.functions.stats import RANGES, _around_rank, exact_percentiles


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(7)
    vals = np.concatenate([rng.integers(0, 50, 3000).astype(float),
                           rng.normal(100, 20, 2000).round(2)])
    groups = rng.integers(0, 3, len(vals))
    pdf = [(int(g), float(v)) for g, v in zip(groups, vals)] + [(1, None), (4, None)]
    df = spark.createDataFrame(pdf, "g int, x double")
    probs = [0.0, 0.33, 0.5, 0.66, 1.0]
    # A small accuracy forces narrow brackets, so the exact step does real work.
    got = {r["g"]: r for r in exact_percentiles(df, "x", probs, by=["g"], accuracy=50).collect()}
    for g in range(3):
        want = np.quantile(vals[groups == g], probs)
        for i, w in enumerate(want):
            assert abs(got[g][f"q{i}"] - w) < 1e-9, (g, i, got[g][f"q{i}"], w)
    assert got[4]["n"] == 0 and got[4]["q2"] is None
    whole = exact_percentiles(df, "x", [0.5], accuracy=50).first()
    assert abs(whole["q0"] - np.quantile(vals, 0.5)) < 1e-9
    spark_exact = df.agg(F.percentile("x", 0.33)).first()[0]
    assert abs(exact_percentiles(df, "x", [0.33], accuracy=50).first()["q0"] - spark_exact) < 1e-9


def test_exact_percentiles_small_and_large_groups(spark):
    rng = np.random.default_rng(3)
    for n, acc in [(804, 10000), (803, 10000), (7, 10000), (20000, 100)]:
        vals = rng.normal(70, 5, n)
        df = spark.createDataFrame([(float(v),) for v in vals], "x double")
        row = exact_percentiles(df, "x", [0.33, 0.66, 0.5], accuracy=acc).first()
        for i, p in enumerate([0.33, 0.66, 0.5]):
            assert abs(row[f"q{i}"] - np.quantile(vals, p)) < 1e-9, (n, p)


def test_exact_percentiles_constant_column(spark):
    df = spark.range(500).select(F.lit(3.5).alias("x"))
    assert exact_percentiles(df, "x", [0.25, 0.9], accuracy=20).first()["q1"] == 3.5


def test_only_values_around_the_rank_are_ordered(spark):
    # Skewed values: most lie close together, a few far off.
    values = [float(i * i % 9973) ** 4 for i in range(20000)]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    counted = df.groupBy(F.lit(0).alias("g"), F.col("x").alias("_v")).count().withColumn(
        "n", F.lit(len(values)))
    pos = (F.col("n") - 1) * 0.5
    ranked = _around_rank(counted, ["g"], pos, few_groups=True)
    assert ranked.count() <= 2 * 1.2 * counted.count() / RANGES + 2
    assert exact_percentiles(df, "x", [0.5]).first()["q0"] == np.quantile(values, 0.5)
