"""Queries over the customer feature table: segments, distributions, filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerlens.operators import distributions as dist
from offerlens.operators import segments as seg
from offerlens.plans.base_sql import with_ctes
from offerlens.plans.customer_queries import STATS_CTES, customer_features_frame

SEGMENT_CTES = STATS_CTES + """,
segments AS (
  SELECT gender, age_range, income_range, became_member_year,
         CAST(count(informational_offer_ratio) AS BIGINT) AS count,
         avg(amount_tr_mean) AS tr_amount_mean, avg(transaction_time_tr_count) AS tr_count_mean
  FROM customer_features
  WHERE informational_offer_ratio = 1
    AND gender IS NOT NULL AND age_range IS NOT NULL AND income_range IS NOT NULL AND became_member_year IS NOT NULL
  GROUP BY ALL
)"""


def filter_customers_by_metric(spark: SparkSession, data_dir: str, metric: str = seg.DEFAULT_METRIC,
                               condition=None) -> DataFrame:
    """Customers whose metric meets the condition (default ``= 1``)."""
    passing = seg.filter_by_metric(customer_features_frame(spark, data_dir), metric, condition)
    return passing.selectExpr(
        "cid", f"CAST(`{metric}` AS DOUBLE) AS metric_value", "gender", "age_range", "income_range",
        "became_member_year", "amount_tr_mean", "transaction_time_tr_count",
    )


FILTER_CUSTOMERS_BY_METRIC_SQL = with_ctes(
    STATS_CTES,
    """
SELECT cid, informational_offer_ratio AS metric_value, gender, age_range, income_range, became_member_year,
       amount_tr_mean, transaction_time_tr_count
FROM customer_features WHERE informational_offer_ratio = 1
""",
)


def discover_segments(spark: SparkSession, data_dir: str, metric: str = seg.DEFAULT_METRIC, condition=None,
                      groups=seg.DEFAULT_GROUPS) -> DataFrame:
    """Demographic segments of customers meeting a preference condition, with size and mean spending."""
    return seg.discover_segments(customer_features_frame(spark, data_dir), metric, condition, groups)


DISCOVER_SEGMENTS_SQL = with_ctes(SEGMENT_CTES, "SELECT * FROM segments")


def top_segments(spark: SparkSession, data_dir: str, metric: str = seg.DEFAULT_METRIC, condition=None,
                 groups=seg.DEFAULT_GROUPS, k: int = seg.DEFAULT_TOP) -> DataFrame:
    """The ten leading segments for a preference condition."""
    segments = seg.discover_segments(customer_features_frame(spark, data_dir), metric, condition, groups)
    return seg.top_segments(segments, groups, k)


TOP_SEGMENTS_SQL = with_ctes(
    SEGMENT_CTES,
    """
SELECT CAST(row_number() OVER w AS INTEGER) AS rank, gender, age_range, income_range, became_member_year,
       count, tr_amount_mean, tr_count_mean
FROM segments
WINDOW w AS (ORDER BY count DESC, round(tr_count_mean, 6) DESC, round(tr_amount_mean, 6) DESC,
             gender, age_range, income_range, became_member_year)
ORDER BY rank LIMIT 10
""",
)


def segment_marginals(spark: SparkSession, data_dir: str, metric: str = seg.DEFAULT_METRIC, condition=None,
                      groups=seg.DEFAULT_GROUPS) -> DataFrame:
    """Segment size along each demographic dimension separately."""
    segments = seg.discover_segments(customer_features_frame(spark, data_dir), metric, condition, groups)
    return seg.segment_marginals(segments, groups)


SEGMENT_MARGINALS_SQL = with_ctes(
    SEGMENT_CTES,
    """
SELECT 'gender' AS dimension, gender AS value, CAST(sum(count) AS BIGINT) AS count FROM segments GROUP BY 2
UNION ALL SELECT 'age_range', age_range, CAST(sum(count) AS BIGINT) FROM segments GROUP BY 2
UNION ALL SELECT 'income_range', income_range, CAST(sum(count) AS BIGINT) FROM segments GROUP BY 2
UNION ALL SELECT 'became_member_year', became_member_year, CAST(sum(count) AS BIGINT) FROM segments GROUP BY 2
""",
)


def preference_segment_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments for each of the seven preference ratios at once."""
    return seg.preference_segment_matrix(customer_features_frame(spark, data_dir))


def _matrix_part(metric: str) -> str:
    return f"""
SELECT '{metric}' AS metric, gender, age_range, income_range, became_member_year,
       CAST(count({metric}) AS BIGINT) AS count, avg(amount_tr_mean) AS tr_amount_mean,
       avg(transaction_time_tr_count) AS tr_count_mean
FROM customer_features
WHERE {metric} = 1 AND gender IS NOT NULL AND age_range IS NOT NULL AND income_range IS NOT NULL
  AND became_member_year IS NOT NULL
GROUP BY gender, age_range, income_range, became_member_year"""


PREFERENCE_SEGMENT_MATRIX_SQL = with_ctes(
    STATS_CTES,
    "\nUNION ALL\n".join(
        _matrix_part(m) for m in (
            "offer_count_ratio", "offer_amount_ratio", "bogo_offer_ratio", "discount_offer_ratio",
            "informational_offer_ratio", "social_offer_ratio", "difficulty_offer_ratio",
        )
    ),
)


def profile_distributions(spark: SparkSession, data_dir: str, columns=dist.DEFAULT_COLUMNS,
                          hue: str = dist.DEFAULT_HUE) -> DataFrame:
    """Ten-bin histograms of customer feature columns per category."""
    return dist.profile_distributions(customer_features_frame(spark, data_dir), columns, hue)


def _stacked_sql(columns) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT '{c}' AS \"column\", CAST(gender AS VARCHAR) AS hue, CAST({c} AS DOUBLE) AS x FROM customer_features "
        f"WHERE gender IS NOT NULL AND {c} IS NOT NULL" for c in columns
    )


def _histogram_sql(columns) -> str:
    return f"""
, vals AS ({_stacked_sql(columns)}),
rng AS (
  SELECT "column", hue,
         CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
         CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi
  FROM vals GROUP BY "column", hue
),
bins AS (
  SELECT "column", hue, lo, hi, b AS bin, lo + (b - 1) * ((hi - lo) / 10) AS bin_lo, lo + b * ((hi - lo) / 10) AS bin_hi
  FROM rng, range(1, 11) t(b)
)
SELECT b."column", b.hue, CAST(b.bin AS INTEGER) AS bin, b.bin_lo, b.bin_hi,
       CAST(count(v.x) AS BIGINT) AS count
FROM bins b LEFT JOIN vals v
  ON v."column" = b."column" AND v.hue = b.hue AND v.x >= b.bin_lo AND (v.x < b.bin_hi OR (b.bin = 10 AND v.x <= b.hi))
GROUP BY b."column", b.hue, b.bin, b.bin_lo, b.bin_hi
"""


PROFILE_DISTRIBUTIONS_SQL = "WITH " + STATS_CTES.strip() + _histogram_sql(dist.DEFAULT_COLUMNS)


def grouped_histogram(spark: SparkSession, data_dir: str, column: str = "amount_tr_mean",
                      hue: str = dist.DEFAULT_HUE) -> DataFrame:
    """Ten-bin histogram of one customer column per category."""
    return dist.grouped_histogram(customer_features_frame(spark, data_dir), column, hue)


GROUPED_HISTOGRAM_SQL = (
    "WITH " + STATS_CTES.strip() + ", hist AS (WITH " + _histogram_sql(["amount_tr_mean"]).lstrip(", \n") + ")"
    + "\nSELECT hue, bin, bin_lo, bin_hi, count FROM hist"
)


def grouped_means(spark: SparkSession, data_dir: str, columns=dist.DEFAULT_COLUMNS,
                  hue: str = dist.DEFAULT_HUE) -> DataFrame:
    """Mean of each customer feature column per category."""
    return dist.grouped_means(customer_features_frame(spark, data_dir), columns, hue)


GROUPED_MEANS_SQL = (
    "WITH " + STATS_CTES.strip() + f", vals AS ({_stacked_sql(dist.DEFAULT_COLUMNS)})\n"
    + 'SELECT "column", hue, avg(x) AS mean, CAST(count(*) AS BIGINT) AS n FROM vals GROUP BY "column", hue'
)


def sorted_categories(spark: SparkSession, data_dir: str, hue: str = dist.DEFAULT_HUE) -> DataFrame:
    """The distinct values of a category column with their sorted position."""
    return dist.sorted_categories(customer_features_frame(spark, data_dir), hue)


SORTED_CATEGORIES_SQL = with_ctes(
    STATS_CTES,
    """
SELECT value, CAST(row_number() OVER (ORDER BY value) AS INTEGER) AS position
FROM (SELECT DISTINCT CAST(gender AS VARCHAR) AS value FROM customer_features WHERE gender IS NOT NULL)
""",
)
