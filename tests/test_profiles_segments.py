import pytest
from pyspark.sql import functions as F

from offerlens.operators import distributions as dist
from offerlens.operators import segments as seg
from offerlens.operators.customers import prepare_customers, profile_quality_report
from tests.builders import profile_df

# Made-up profiles covering band edges, the 118 marker and implausible ages.
PROFILES = [
    ("p1", "F", 35, 45000.0, 20141231),
    ("p2", "M", 36, 45001.0, 20150101),
    ("p3", "O", 100, 120000.0, 20180715),
    ("p4", "F", 17, 29000.0, 20120601),
    ("p5", None, 118, None, 20170301),
    ("p6", "M", 101, 60000.0, 20160301),
    ("p7", "M", None, 60000.0, 20160301),
    ("p8", "M", 75, 121000.0, 20190201),
    ("p8", "M", 75, 121000.0, 20190201),
]


def test_cleaned_profiles(spark):
    rows = {r["cid"]: r for r in prepare_customers(profile_df(spark, PROFILES)).collect()}
    assert set(rows) == {"p1", "p2", "p3", "p4", "p8"}
    expect = {
        "p1": (12, "(2012, 2014]", "(17, 35]", "(29, 45]"),
        "p2": (1, "(2014, 2016]", "(35, 55]", "(45, 60]"),
        "p3": (7, "(2016, 2018]", "(75, 100]", "(90, 120]"),
        "p4": (6, None, None, None),
        "p8": (2, None, "(55, 75]", None),
    }
    for cid, (month, year, age, income) in expect.items():
        r = rows[cid]
        assert (r["became_member_month"], r["became_member_year"], r["age_range"], r["income_range"]) == (
            month, year, age, income)
    assert rows["p1"]["income"] == 45.0


def test_profile_quality(spark):
    rows = PROFILES + [("p9", "F", 40, 50000.0, 20150230), ("p10", "F", 40, 50000.0, 2015061)]
    got = {r["issue"]: r["rows"] for r in profile_quality_report(profile_df(spark, rows)).collect()}
    assert got == {
        "age_missing_marker": 1, "age_over_100": 1, "age_null": 1, "gender_null": 1, "income_null": 1,
        "income_out_of_bands": 3, "member_date_invalid": 2, "repeated_row": 1,
    }


FEATURE_ROWS = [
    ("F", 1.0, 10.0, 1), ("F", 1.0, 20.0, 3), ("M", 1.0, 5.0, 4), ("M", 1.0, 7.0, 2),
    ("M", 0.5, 9.0, 9), ("O", None, 9.0, 9), (None, 1.0, 9.0, 9),
]


def test_segments_rank_by_count_then_purchases(spark):
    df = spark.createDataFrame(FEATURE_ROWS, "gender string, m double, amount_tr_mean double, "
                                             "transaction_time_tr_count bigint")
    segs = seg.discover_segments(df, "m", groups=["gender"])
    top = seg.top_segments(segs, ["gender"]).collect()
    assert [(r["rank"], r["gender"], r["count"], r["tr_amount_mean"], r["tr_count_mean"]) for r in top] == [
        (1, "M", 2, 6.0, 3.0), (2, "F", 2, 15.0, 2.0)]
    marg = {(r["dimension"], r["value"]): r["count"] for r in seg.segment_marginals(segs, ["gender"]).collect()}
    assert marg == {("gender", "M"): 2, ("gender", "F"): 2}
    assert seg.filter_by_metric(df, "m", ">= 0.5").count() == 6


def test_histogram_bins_and_means(spark):
    rows = [("F", 0.0), ("F", 1.0), ("F", 5.0), ("F", 10.0), ("M", 3.0), ("M", 3.0), ("M", None)]
    df = spark.createDataFrame(rows, "gender string, v double")
    hist = {(r["hue"], r["bin"]): r for r in dist.grouped_histogram(df, "v").collect()}
    f_counts = [hist[("F", b)]["count"] for b in range(1, 11)]
    assert f_counts == [1, 1, 0, 0, 0, 1, 0, 0, 0, 1]
    m_counts = [hist[("M", b)]["count"] for b in range(1, 11)]
    assert m_counts == [0, 0, 0, 0, 0, 2, 0, 0, 0, 0]
    assert hist[("M", 1)]["bin_lo"] == pytest.approx(2.5) and hist[("M", 10)]["bin_hi"] == pytest.approx(3.5)
    means = {r["hue"]: (r["mean"], r["n"]) for r in dist.grouped_means(df, ["v"]).collect()}
    assert means == {"F": (4.0, 4), "M": (3.0, 2)}
    cats = [(r["value"], r["position"]) for r in dist.sorted_categories(df).orderBy("position").collect()]
    assert cats == [("F", 1), ("M", 2)]


def test_histogram_edges_follow_bin_bounds(spark):
    # Values chosen to sit exactly on computed bin edges.
    values = [0.1 * i for i in range(11)] + [0.3, 0.7]
    df = spark.createDataFrame([("a", v) for v in values], "gender string, v double")
    rows = dist.grouped_histogram(df, "v").collect()
    assert sum(r["count"] for r in rows) == len(values)
    for r in rows:
        inside = [v for v in values if v >= r["bin_lo"] and (v < r["bin_hi"] or (r["bin"] == 10 and v <= 1.0))]
        assert r["count"] == len(inside)


def test_preference_matrix_matches_single_metric(spark):
    df = spark.createDataFrame(
        [("F", "a", "b", "c", 1.0, 1.0, 3.0, 2), ("M", "a", "b", "c", 1.0, 0.0, 5.0, 1)],
        "gender string, age_range string, income_range string, became_member_year string, "
        "offer_count_ratio double, bogo_offer_ratio double, amount_tr_mean double, transaction_time_tr_count bigint",
    )
    for name in ["offer_amount_ratio", "discount_offer_ratio", "informational_offer_ratio", "social_offer_ratio",
                 "difficulty_offer_ratio"]:
        df = df.withColumn(name, F.lit(None).cast("double"))
    matrix = seg.preference_segment_matrix(df)
    assert matrix.where("metric = 'offer_count_ratio'").count() == 2
    assert matrix.where("metric = 'bogo_offer_ratio'").count() == 1
