"""Predictions and forecasts for revenue-cycle work queues.

* ``payment_outcome``: for every published charge, the probability that it is paid in
  full within 90 days of service.  Trained on charges whose 90-day window had closed
  by the cut-off date; charges still inside the window are the ones to act on.
* ``claim_denials``: for every current claim, the probability that it is denied.
  Trained on claims with a final status (paid, partially paid, denied, rejected).
* ``payment_delay``: days from service to payment per payor and service month, with
  a per-payor linear trend projected over the next months.

The classifiers are Spark MLlib logistic regressions over hashed categorical features
(no dictionary of payors or providers is collected to the driver) plus a few numeric
ones; training is a distributed aggregation.  The rows with their features are written
before a model reads them, since it does so several times.  The trend is fitted in closed form
from per-payor sums, one grouped aggregation with no per-payor loop.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from medledger.functions.dates import month_label
from medledger.plans import gold, silver
from medledger.plans.quality import strip_ws
from medledger.plans.revenue import DENIED_STATUSES, PAID_STATUSES
from medledger.plans.settings import CLAIM_TAG_SOURCES
from medledger.sources.sinks import replace_table
from medledger.sources.storage import new_work_dir
from medledger.sources.tables import read_table

CUTOFF = dt.date(2024, 12, 31)
WINDOW_DAYS = 90
#: Buckets that feature values are hashed to; few values share one below a million values.
HASH_FEATURES = 1 << 20
HOLDOUT_SHARE = 0.2


def holdout(key: Column, share: float = HOLDOUT_SHARE) -> Column:
    """A stable pseudo-random split: True for about ``share`` of the keys."""
    return F.pmod(F.xxhash64(key), F.lit(1000)) < F.lit(int(share * 1000))


def _classifier(categorical: list[str], numeric: list[str], label: str) -> Pipeline:
    hasher = FeatureHasher(
        inputCols=categorical + numeric,
        outputCol="features",
        numFeatures=HASH_FEATURES,
        categoricalCols=categorical,
    )
    model = LogisticRegression(featuresCol="features", labelCol=label, maxIter=50, regParam=0.01)
    return Pipeline(stages=[hasher, model])


def _scored(pipeline: Pipeline, rows: DataFrame, known: str, name: str) -> DataFrame:
    """``rows`` with their predictions, learnt from those where ``known`` and not ``held_out``."""
    spark = rows.sparkSession
    folder = new_work_dir(spark, f"model-{name}")
    rows = replace_table(rows, f"{folder}/rows")
    # Every step of the training adds up one vector of all weights for each partition.
    training = rows.filter(F.col(known) & ~F.col("held_out")).coalesce(spark.sparkContext.defaultParallelism)
    pipeline.fit(training).write().save(f"{folder}/model")
    # A fitted model holds on to its session, which can't be sent to tasks once it has observed metrics; a stored one doesn't.
    out = PipelineModel.load(f"{folder}/model").transform(rows)
    return out.withColumn(f"p_{name}", vector_to_array("probability")[1]).withColumn(
        f"predicted_{name}", F.col("prediction") == 1.0
    )


# --- payment outcome --------------------------------------------------------------


def payment_features(fact: DataFrame) -> DataFrame:
    visit = F.lower(strip_ws(F.col("VisitType")))
    return fact.select(
        "TransactionID", "datasource", "ServiceDate", "PaidDate", "Amount", "PaidAmount",
        F.coalesce(F.col("datasource"), F.lit("?")).alias("f_source"),
        F.coalesce(F.col("AmountType"), F.lit("?")).alias("f_amount_type"),
        F.coalesce(visit, F.lit("?")).alias("f_visit"),
        F.coalesce(F.col("ICDCode"), F.lit("?")).alias("f_diagnosis"),
        F.coalesce(F.col("FK_ProviderID"), F.lit("?")).alias("f_provider"),
        F.coalesce(F.col("ProcedureCode"), F.lit("?")).alias("f_procedure"),
        F.log1p(F.greatest(F.coalesce(F.col("Amount"), F.lit(0.0)), F.lit(0.0))).alias("f_log_amount"),
        F.coalesce(F.month("ServiceDate"), F.lit(0)).cast("double").alias("f_month"),
    )


def paid_in_full_within(window_days: int = WINDOW_DAYS) -> Column:
    return (
        F.col("PaidDate").isNotNull()
        & (F.col("PaidDate") <= F.date_add(F.col("ServiceDate"), window_days))
        & (F.coalesce(F.col("PaidAmount"), F.lit(0.0)) >= F.coalesce(F.col("Amount"), F.lit(0.0)))
    )


def payment_outcome(fact: DataFrame, cutoff: dt.date = CUTOFF, window_days: int = WINDOW_DAYS) -> DataFrame:
    """Per charge: known outcome (if its window closed by ``cutoff``), the predicted
    probability of full payment within the window, and whether the charge was held out
    of training.  Charges serviced later, or without a service date, are scored, too."""
    rows = payment_features(fact)
    known = F.coalesce(F.col("ServiceDate") <= F.date_sub(F.lit(cutoff), window_days), F.lit(False))
    # Payments after the cut-off were not yet visible when the model was trained.
    seen = paid_in_full_within(window_days) & (F.col("PaidDate") <= F.lit(cutoff))
    rows = rows.withColumn("outcome_known", known).withColumn(
        "label", F.when(known, seen.cast("double"))
    ).withColumn("held_out", holdout(F.col("TransactionID")))
    categorical = ["f_source", "f_amount_type", "f_visit", "f_diagnosis", "f_provider", "f_procedure"]
    pipeline = _classifier(categorical, ["f_log_amount", "f_month"], "label")
    return _scored(pipeline, rows, "outcome_known", "paid_in_full").select(
        "TransactionID", "datasource", "ServiceDate", "Amount", "outcome_known", "held_out",
        F.col("label").cast("boolean").alias("paid_in_full"),
        "p_paid_in_full", "predicted_paid_in_full",
    )


# --- claim denials ----------------------------------------------------------------


def claim_features(claims: DataFrame, transactions: DataFrame, tag_sources=CLAIM_TAG_SOURCES) -> DataFrame:
    """Current clean claims with their billing line's attributes attached."""
    pair = F.lit(None).cast("string")
    for tag, source in reversed(list(tag_sources.items())):
        pair = F.when(F.col("datasource") == tag, F.lit(source)).otherwise(pair)
    c = claims.filter(F.col("is_current") & ~F.col("is_quarantined")).withColumn("_src", pair)
    t = (
        transactions.filter(F.col("is_current") & ~F.col("is_quarantined"))
        .select(
            F.col("SRC_TransactionID").alias("TransactionID"), F.col("datasource").alias("_src"),
            F.col("AmountType").alias("t_amount_type"), F.col("LineOfBusiness").alias("t_lob"),
            F.col("ProcedureCode").cast("string").alias("t_procedure"),
        )
        .dropDuplicates(["TransactionID", "_src"])
    )
    status = F.lower(strip_ws(F.col("ClaimStatus")))
    amount = strip_ws(F.col("ClaimAmount")).try_cast("double")
    return c.join(t, ["TransactionID", "_src"], "left").select(
        "ClaimID", "PayorID", "ClaimStatus", "datasource", "ServiceDate",
        status.isin(*DENIED_STATUSES, *PAID_STATUSES).alias("final_status"),
        status.isin(*DENIED_STATUSES).cast("double").alias("label"),
        F.coalesce(F.col("datasource"), F.lit("?")).alias("f_source"),
        F.coalesce(F.col("PayorID"), F.lit("?")).alias("f_payor"),
        F.coalesce(F.col("PayorType"), F.lit("?")).alias("f_payor_type"),
        F.coalesce(F.col("t_amount_type"), F.lit("?")).alias("f_amount_type"),
        F.coalesce(F.col("t_lob"), F.lit("?")).alias("f_lob"),
        F.coalesce(F.col("t_procedure"), F.lit("?")).alias("f_procedure"),
        F.log1p(F.greatest(F.coalesce(amount, F.lit(0.0)), F.lit(0.0))).alias("f_log_amount"),
        F.coalesce(F.datediff("ClaimDate", "ServiceDate"), F.lit(0)).cast("double").alias("f_lag"),
    )


def claim_denials(claims: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per current claim: its outcome if final and the predicted denial probability."""
    rows = claim_features(claims, transactions).withColumn("held_out", holdout(F.col("ClaimID")))
    categorical = ["f_source", "f_payor", "f_payor_type", "f_amount_type", "f_lob", "f_procedure"]
    pipeline = _classifier(categorical, ["f_log_amount", "f_lag"], "label")
    return _scored(pipeline, rows, "final_status", "denied").select(
        "ClaimID", "PayorID", "ClaimStatus", "final_status", "held_out",
        F.when(F.col("final_status"), F.col("label").cast("boolean")).alias("denied"),
        "p_denied", "predicted_denied",
    )


# --- payment delay ----------------------------------------------------------------

FORECAST_MONTHS = 3


def _month_index(label: Column) -> Column:
    """Months since year 0 for a ``yyyyMM`` label."""
    return F.substring(label, 1, 4).cast("int") * 12 + F.substring(label, 5, 2).cast("int") - 1


def _label_of(index: Column) -> Column:
    return F.format_string("%04d%02d", F.floor(index / 12).cast("int"), (F.pmod(index, F.lit(12)) + 1).cast("int"))


def payment_delay(transactions: DataFrame, horizon: int = FORECAST_MONTHS) -> DataFrame:
    """Observed and forecast days from service to payment per payor and month.

    Observed rows are the mean delay of each payor's payments by service month.  A
    least-squares line through a payor's monthly means (weighted by payments) is
    projected ``horizon`` months past its last observed month; with a single month
    the forecast is that month's mean.  Forecasts are never negative.
    """
    paid = transactions.filter(
        F.col("is_current") & ~F.col("is_quarantined") & F.col("PaidDate").isNotNull()
        & F.col("ServiceDate").isNotNull()
    )
    monthly = paid.groupBy("PayorID", month_label("ServiceDate").alias("YYYYMM")).agg(
        F.count(F.lit(1)).cast("bigint").alias("payments"),
        F.avg(F.datediff("PaidDate", "ServiceDate")).alias("avg_days"),
    )
    x = _month_index(F.col("YYYYMM")).cast("double")
    w, y = F.col("payments").cast("double"), F.col("avg_days")
    fit = monthly.groupBy("PayorID").agg(
        F.sum(w).alias("sw"), F.sum(w * x).alias("sx"), F.sum(w * y).alias("sy"),
        F.sum(w * x * x).alias("sxx"), F.sum(w * x * y).alias("sxy"),
        F.max(x).alias("last"), F.count(F.lit(1)).alias("months"),
    )
    denom = F.col("sw") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when((F.col("months") > 1) & (denom != 0),
                   (F.col("sw") * F.col("sxy") - F.col("sx") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("sw")
    )
    ahead = fit.select(
        "PayorID", "slope", "intercept",
        F.explode(F.sequence(F.col("last").cast("int") + 1, F.col("last").cast("int") + horizon)).alias("_m"),
    )
    forecast = ahead.select(
        "PayorID",
        _label_of(F.col("_m")).alias("YYYYMM"),
        F.lit("forecast").alias("kind"),
        F.lit(None).cast("bigint").alias("payments"),
        F.greatest(F.col("intercept") + F.col("slope") * F.col("_m"), F.lit(0.0)).alias("days_to_payment"),
    )
    observed = monthly.select(
        "PayorID", "YYYYMM", F.lit("observed").alias("kind"), "payments",
        F.col("avg_days").cast("double").alias("days_to_payment"),
    )
    return observed.unionByName(forecast)


# --- jobs over a folder of raw tables --------------------------------------------


def payment_outcome_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_outcome(gold.fact_from_raw(spark, source_dir))


def claim_denial_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return claim_denials(
        silver.load_claims(read_table(spark, source_dir, "claims_landing")),
        silver.load_transactions(read_table(spark, source_dir, "emr_transactions")),
    )


def payment_delay_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return payment_delay(silver.load_transactions(read_table(spark, source_dir, "emr_transactions")))
