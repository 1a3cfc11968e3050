"""Profiling and feature-preparation jobs over the credit-default table.

Each job takes a session and the folder holding the tables. ``*_SQL``
constants state the results in plain SQL over views named after the tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from modelyard.operators import features, profile
from modelyard.session import read_table

LABEL = "default_payment_next_month"
CREDIT_FEATURES = ["limit_bal", "education", "marriage", "age", "bill_amt1", "bill_amt2", "bill_amt3",
                   "bill_amt4", "bill_amt5", "pay_amt1", "pay_amt2", "pay_amt4"]
AGE_SPLITS = ["", 1, 2, ""]


def _credit(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "credit_accounts")


def label_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of each default label value, null included."""
    c = profile.value_counts(_credit(spark, root), LABEL)
    return c.select(F.col(LABEL).cast("long").alias("label"), F.col("n").cast("long"))


def distinct_education(spark: SparkSession, root: str) -> DataFrame:
    """Distinct education codes (null is a value) and how many there are."""
    return profile.distinct_values(_credit(spark, root), "education")


def group_min_max(spark: SparkSession, root: str) -> DataFrame:
    """Youngest and oldest plausible age (18 to 100) per education code."""
    r = profile.group_min_max(_credit(spark, root), "education", "age", 18, 100)
    return r.select("education", F.col("n").cast("long"), "min_age", "max_age")


def grouped_boxplot(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot summary of age per education code."""
    return profile.boxplot(_credit(spark, root), ["education"], "age")


def global_boxplot(spark: SparkSession, root: str) -> DataFrame:
    """Box-plot summary of the whole credit-limit column, reported as group nonFeatures."""
    b = profile.boxplot(_credit(spark, root), [], "limit_bal")
    return b.select(F.lit("nonFeatures").alias("group"), *b.columns)


def boxplot_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose age lies beyond the box-plot fences of their education code."""
    o = profile.iqr_outliers(_credit(spark, root), ["education"], "age")
    return o.select("id", "education", "age", "side")


def exact_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Exact quartiles of the credit limit."""
    return profile.exact_quantiles(_credit(spark, root), "limit_bal")


def approx_group_quartiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the credit limit per education code."""
    return profile.approx_quantiles_by_group(_credit(spark, root), "education", "limit_bal")


def age_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Age binned at 1 and 2 with open outer bounds."""
    c = _credit(spark, root)
    return features.bucketize(c, "age", AGE_SPLITS).select("id", "age", "bucket")


def credit_derived_columns(spark: SparkSession, root: str) -> DataFrame:
    """Bill and payment totals, next year's age and an education segment."""
    return features.credit_derived_columns(_credit(spark, root))


def credit_row_maps(spark: SparkSession, root: str) -> DataFrame:
    """Limit, education, marriage and age of each account as a name-to-text map."""
    return features.row_map(_credit(spark, root), ["limit_bal", "education", "marriage", "age"])


def credit_feature_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Label and the twelve credit features as a double array per labelled row."""
    return features.feature_array(_credit(spark, root), CREDIT_FEATURES, LABEL, keep=["id"])


def largest_credit_limits(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The n accounts with the highest credit limit, ties by id: a top-n report.

    ``orderBy`` + ``limit`` plans as a top-n that keeps n rows per task.
    """
    c = _credit(spark, root).where(F.col("limit_bal").isNotNull()).dropDuplicates(["id"])
    top = c.orderBy(F.col("limit_bal").desc(), F.col("id").asc()).limit(n)
    return top.select("id", "limit_bal", "education", "age", F.col(LABEL).alias("label"))


DEFAULT_RATE_QUERY = """
SELECT education, COUNT(*) AS accounts,
       SUM(CASE WHEN default_payment_next_month = 1 THEN 1 ELSE 0 END) AS defaults,
       SUM(CASE WHEN default_payment_next_month = 1 THEN 1 ELSE 0 END) / COUNT(*) AS default_rate
FROM (SELECT id, first(education) AS education, first(default_payment_next_month) AS default_payment_next_month
      FROM credit_accounts GROUP BY id) AS accounts
WHERE default_payment_next_month IS NOT NULL
GROUP BY education"""


def default_rate_sql(spark: SparkSession, root: str, view: str | None = None) -> DataFrame:
    """Default rate per education code, as SQL over a registered view of the table."""
    view = view or f"credit_accounts_{uuid.uuid4().hex}"
    _credit(spark, root).createOrReplaceTempView(view)
    q = spark.sql(DEFAULT_RATE_QUERY.replace("credit_accounts", view))
    return q.select(F.col("education").cast("long"), F.col("accounts").cast("long"),
                    F.col("defaults").cast("long"), F.col("default_rate").cast("double"))


DEFAULT_RATE_SQL_SQL = """
SELECT education, CAST(COUNT(*) AS BIGINT) AS accounts,
       CAST(SUM(CASE WHEN default_payment_next_month = 1 THEN 1 ELSE 0 END) AS BIGINT) AS defaults,
       SUM(CASE WHEN default_payment_next_month = 1 THEN 1 ELSE 0 END) / COUNT(*) AS default_rate
FROM (SELECT DISTINCT * FROM credit_accounts) WHERE default_payment_next_month IS NOT NULL GROUP BY 1"""

LABEL_DISTRIBUTION_SQL = """
SELECT default_payment_next_month AS label, CAST(COUNT(*) AS BIGINT) AS n FROM credit_accounts GROUP BY 1"""

DISTINCT_EDUCATION_SQL = """
SELECT education, CAST((SELECT COUNT(*) FROM (SELECT DISTINCT education FROM credit_accounts)) AS BIGINT)
       AS n_values
FROM (SELECT DISTINCT education FROM credit_accounts)"""

GROUP_MIN_MAX_SQL = """
SELECT education, CAST(COUNT(*) AS BIGINT) AS n, MIN(age) AS min_age, MAX(age) AS max_age
FROM credit_accounts WHERE age BETWEEN 18 AND 100 GROUP BY 1"""

_SQL_QUARTILES = """
r AS (SELECT {g} v, ROW_NUMBER() OVER (PARTITION BY {p} ORDER BY v) AS rk, COUNT(*) OVER (PARTITION BY {p}) AS n
      FROM (SELECT {g} {value} AS v FROM credit_accounts WHERE {value} IS NOT NULL {where})),
q AS (SELECT {g} MAX(n) AS n,
             MIN(CASE WHEN rk = GREATEST(1, CEIL(0.25 * n)) THEN v END) AS q1,
             MIN(CASE WHEN rk = GREATEST(1, CEIL(0.5 * n)) THEN v END) AS med,
             MIN(CASE WHEN rk = GREATEST(1, CEIL(0.75 * n)) THEN v END) AS q3
      FROM r {group_by})"""

GROUPED_BOXPLOT_SQL = "WITH" + _SQL_QUARTILES.format(g="education,", p="education", value="age",
                                                     where="AND education IS NOT NULL",
                                                     group_by="GROUP BY education") + """,
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE n > 5)
SELECT f.education, CAST(f.n AS BIGINT) AS n,
       CASE WHEN q3 <> q1 THEN CAST((SELECT MIN(age) FROM credit_accounts c WHERE c.education = f.education
                                     AND c.age > f.lo) AS DOUBLE) END AS low,
       CAST(q1 AS DOUBLE) AS q1, CAST(med AS DOUBLE) AS median, CAST(q3 AS DOUBLE) AS q3,
       CASE WHEN q3 <> q1 THEN CAST((SELECT MAX(age) FROM credit_accounts c WHERE c.education = f.education
                                     AND c.age < f.hi) AS DOUBLE) END AS high
FROM f"""

GLOBAL_BOXPLOT_SQL = "WITH" + _SQL_QUARTILES.format(g="", p="1", value="limit_bal", where="", group_by="") + """,
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE n > 5)
SELECT 'nonFeatures' AS "group", CAST(n AS BIGINT) AS n,
       CASE WHEN q3 <> q1 THEN (SELECT MIN(limit_bal) FROM credit_accounts WHERE limit_bal > f.lo) END AS low,
       q1, med AS median, q3,
       CASE WHEN q3 <> q1 THEN (SELECT MAX(limit_bal) FROM credit_accounts WHERE limit_bal < f.hi) END AS high
FROM f"""

BOXPLOT_OUTLIERS_SQL = "WITH" + _SQL_QUARTILES.format(g="education,", p="education", value="age",
                                                      where="AND education IS NOT NULL",
                                                      group_by="GROUP BY education") + """,
f AS (SELECT *, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q WHERE n > 5)
SELECT id, c.education, age, CASE WHEN age < lo THEN 'low' ELSE 'high' END AS side
FROM credit_accounts c JOIN f ON c.education = f.education WHERE age < lo OR age > hi"""

EXACT_QUANTILES_SQL = "WITH" + _SQL_QUARTILES.format(g="", p="1", value="limit_bal", where="", group_by="") + """
SELECT 0.25 AS p, q1 AS value FROM q WHERE n > 0
UNION ALL SELECT 0.5, med FROM q WHERE n > 0 UNION ALL SELECT 0.75, q3 FROM q WHERE n > 0"""

AGE_BUCKETS_SQL = """
SELECT id, age, CASE WHEN age IS NULL THEN NULL WHEN age < 1 THEN 0.0 WHEN age < 2 THEN 1.0 ELSE 2.0 END AS bucket
FROM credit_accounts"""

CREDIT_DERIVED_COLUMNS_SQL = """
SELECT id, bill_amt1 + bill_amt2 + bill_amt3 + bill_amt4 + bill_amt5 AS bill_total,
       pay_amt1 + pay_amt2 + pay_amt4 AS pay_total, age + 1 AS age_next,
       CASE WHEN education IS NOT NULL THEN 'edu_' || CAST(education AS VARCHAR) END AS segment
FROM credit_accounts"""

CREDIT_FEATURE_VECTORS_SQL = """
SELECT id, CAST(default_payment_next_month AS DOUBLE) AS label,
       [COALESCE(CAST(limit_bal AS DOUBLE), 0), COALESCE(CAST(education AS DOUBLE), 0),
        COALESCE(CAST(marriage AS DOUBLE), 0), COALESCE(CAST(age AS DOUBLE), 0),
        COALESCE(bill_amt1, 0), COALESCE(bill_amt2, 0), COALESCE(bill_amt3, 0), COALESCE(bill_amt4, 0),
        COALESCE(bill_amt5, 0), COALESCE(pay_amt1, 0), COALESCE(pay_amt2, 0), COALESCE(pay_amt4, 0)] AS features
FROM credit_accounts WHERE default_payment_next_month IS NOT NULL"""

LARGEST_CREDIT_LIMITS_SQL = """
SELECT id, limit_bal, education, age, default_payment_next_month AS label
FROM (SELECT DISTINCT * FROM credit_accounts WHERE limit_bal IS NOT NULL)
ORDER BY limit_bal DESC, id LIMIT 10"""

CREDIT_ROW_MAPS_SQL = """
SELECT id, MAP {'limit_bal': CAST(limit_bal AS VARCHAR), 'education': CAST(education AS VARCHAR),
                'marriage': CAST(marriage AS VARCHAR), 'age': CAST(age AS VARCHAR)} AS attrs
FROM credit_accounts"""
