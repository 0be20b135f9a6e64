"""Credit bureau loans: per-customer history counts and amount quantiles.

A few customers hold very many loans.  Per-customer figures are grouped
aggregates that combine map-side (a distinct count first reduces to
(customer, type) pairs), so the hot customers shrink before the shuffle;
attaching them back to the loans is a join that adaptive execution splits
when one customer's partition is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.relational import attach_group_count
from quarry.sources.tables import read_table

# Relative rank accuracy of the quantile sketch: 1 / 10,000 of the group size.
QUANTILE_ACCURACY = 10000


def loans(spark: SparkSession, base_dir: str, cols=None) -> DataFrame:
    """Bureau loans (``loan_id`` plus ``cols``, default all) with repeated copies kept once.

    Rows sharing a loan_id are exact copies, so ``distinct`` over the needed
    columns keeps one per loan; it is a hash aggregate on those columns
    (no sort), and only those columns are read.
    """
    raw = read_table(spark, base_dir, "bureau_loans")
    if cols is not None:
        raw = raw.select("loan_id", *cols)
    return raw.distinct()


def loan_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each loan with its customer's loan count and distinct loan-type count."""
    df = loans(spark, base_dir, ["customer_id", "loan_type", "days_credit"])
    out = attach_group_count(df, "customer_id", [
        F.count(F.lit(1)).alias("customer_loans"),
        F.count_distinct("loan_type").alias("customer_loan_types")])
    return out.select("loan_id", "customer_id", "loan_type", "days_credit", "customer_loans",
                      "customer_loan_types")


def loan_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: loans and distinct loan types."""
    return (loans(spark, base_dir, ["customer_id", "loan_type"])
            .filter(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("loans"), F.count_distinct("loan_type").alias("loan_types")))


def loan_amount_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of credit_sum per (loan_type, status).

    ``percentile_approx`` keeps a mergeable sketch per group, so the
    aggregate is partial on the map side and the result values are actual
    amounts from the group.
    """
    return (loans(spark, base_dir, ["loan_type", "status", "credit_sum"])
            .filter(F.col("credit_sum").isNotNull())
            .groupBy("loan_type", "status")
            .agg(F.count("credit_sum").alias("loans"),
                 F.percentile_approx("credit_sum", [0.5, 0.9], QUANTILE_ACCURACY).alias("q"))
            .select("loan_type", "status", "loans", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90")))


def loan_customer_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per customer: activity, arrears, pace of borrowing, amounts and the latest loan.

    The gaps between a customer's loans in order of ``days_credit`` add up to the span from
    the first loan to the last, so their mean needs no sorting of the loans.
    """
    df = loans(spark, base_dir, ["customer_id", "loan_type", "status", "days_credit",
                                 "credit_sum", "overdue_days"]).filter("customer_id IS NOT NULL")
    n, days = F.count(F.lit(1)), F.col("days_credit")
    latest = F.max(F.struct("days_credit", "loan_id", "loan_type"))
    return df.groupBy("customer_id").agg(
        F.avg((F.col("status") == "Active").cast("int")).alias("active_share"),
        F.avg((F.col("overdue_days") > 0).cast("int")).alias("overdue_share"),
        F.when(n > 1, (F.max(days) - F.min(days)) / (n - 1)).alias("mean_gap_days"),
        F.sum("credit_sum").alias("credit_total"), latest.alias("latest")).select(
        "customer_id", "active_share", "overdue_share", "mean_gap_days", "credit_total",
        F.col("latest.days_credit").alias("latest_days"), F.col("latest.loan_type").alias("latest_type"))


# --------------------------------------------------------- SQL oracles

_LOANS_CTE = """
WITH l AS (
  SELECT loan_id, any_value(customer_id) AS customer_id, any_value(loan_type) AS loan_type,
         any_value(status) AS status, any_value(days_credit) AS days_credit,
         any_value(credit_sum) AS credit_sum,
         any_value(overdue_days) AS overdue_days
  FROM bureau_loans GROUP BY loan_id
)
"""

LOAN_TYPE_COUNTS_SQL = _LOANS_CTE + """
SELECT customer_id, count(*) AS loans, count(DISTINCT loan_type) AS loan_types
FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id
"""

LOAN_HISTORY_FEATURES_SQL = _LOANS_CTE + """, c AS (
  SELECT customer_id, count(*) AS customer_loans, count(DISTINCT loan_type) AS customer_loan_types
  FROM l WHERE customer_id IS NOT NULL GROUP BY customer_id
)
SELECT l.loan_id, l.customer_id, l.loan_type, l.days_credit, c.customer_loans, c.customer_loan_types
FROM l LEFT JOIN c ON l.customer_id = c.customer_id
"""

LOAN_CUSTOMER_PROFILE_SQL = _LOANS_CTE + """, gaps AS (
  SELECT *, days_credit - lag(days_credit) OVER (PARTITION BY customer_id ORDER BY days_credit, loan_id) AS gap
  FROM l WHERE customer_id IS NOT NULL
)
SELECT customer_id, avg(CASE WHEN status = 'Active' THEN 1 ELSE 0 END) AS active_share,
       avg(CASE WHEN overdue_days > 0 THEN 1 ELSE 0 END) AS overdue_share,
       avg(gap) AS mean_gap_days, sum(credit_sum) AS credit_total,
       max(days_credit) AS latest_days, arg_max(loan_type, {'d': days_credit, 'l': loan_id}) AS latest_type
FROM gaps GROUP BY customer_id
"""
