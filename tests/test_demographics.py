import numpy as np
from pyspark.sql import functions as F

from cadenza.functions.bands import AGE_BANDS
from cadenza.plans import demographics as D


def test_priors_sum_to_one_and_rules(spark, small):
    long = D.listener_demographic_priors(spark, small)
    sums = long.groupBy("user_id", "attribute").agg(F.sum("probability").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-12 for r in sums)
    prof = spark.createDataFrame([("u1", "rock", 0.8, 0.7, 0.1, 0.5, 0.1), ("u2", "polka", 0.1, 0.1, 0.1, 0.1, 0.1)],
                                 "user_id string, top_genre string, avg_energy double, avg_valence double, "
                                 "avg_danceability double, avg_acousticness double, avg_speechiness double")
    arr = {r.user_id: r for r in D.prior_arrays(prof).collect()}
    age = np.array([15, 30, 25, 15, 10, 5], dtype=float) * [1.2, 1.2, 1, 1, 1, 1]
    assert np.allclose(arr["u1"].age, age / age.sum())
    gender = np.array([60, 40 * 1.1])
    assert np.allclose(arr["u1"].gender, gender / gender.sum())
    assert np.allclose(arr["u2"].region, np.array([27, 28, 22, 23]) / 100)


def test_draws_are_valid_and_repeatable(spark, small):
    a = D.assign_listener_demographics(spark, small).orderBy("user_id").collect()
    b = D.assign_listener_demographics(spark, small).orderBy("user_id").collect()
    assert a == b and all(r.synthetic for r in a)
    bands = {band: (lo, hi) for band, lo, hi in AGE_BANDS}
    for r in a:
        lo, hi = bands[r.age_group]
        assert lo <= r.age <= hi and r.country in D.REGION_COUNTRIES[r.region]


def test_distribution_check_and_hours(spark, small):
    rows = D.demographic_distribution_check(spark, small).collect()
    assert len(rows) == 8
    assert abs(sum(r.actual_pct for r in rows if r.attribute == "age") - 100) < 1e-9
    # the mean of the 13 gender priors: Male 636 / 13, Female 664 / 13
    assert abs([r for r in rows if r.value == "Male"][0].expected_pct - 636 / 13) < 1e-12
    assert abs([r for r in rows if r.value == "Female"][0].expected_pct - 664 / 13) < 1e-12
    hours = D.impute_monthly_hours(spark, small).toPandas().monthly_hours.dropna()
    assert len(hours) > 0 and hours.between(5, 60).all()
