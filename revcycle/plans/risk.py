"""Claim denial risk.

A logistic regression (Spark ML) learns from resolved claims (denied = 1,
paid or partially paid = 0) and scores the open ones (pending or submitted).
Features come from the claim (payor, payor type, amounts, service-to-claim
lag, department, provider) and its matched transaction (visit type, line of
business, payment type, charge). The paid amount is left out: it is only
known once a claim is resolved.

The job fits on all resolved claims. To measure quality, fit on a random share
of them (by a hash of the claim id) and rank the others (``holdout_auc``).
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revcycle.functions.money import text_money
from revcycle.operators.joins import broadcast_if_small
from revcycle.plans import gold as G
from revcycle.plans.analytics import CLAIM_SITE_TO_EMR
from revcycle.sources.tables import Lake

LABELS = {"denied": 1.0, "paid": 0.0, "partially paid": 0.0}
OPEN_STATUSES = ("pending", "submitted")
CATEGORICAL = ("PayorType", "Datasource", "LineOfBusiness", "AmountType")
BASE_NUMERIC = ("claim_amount", "deductible", "coinsurance", "copay", "claim_lag_days", "charge", "log_amount",
                "large_charge", "log_over_large", "claim_above_charge")
# Groups whose denial rate is a feature.
RATE_FEATURES = {"PayorID": "payor_rate", "DeptID": "dept_rate", "ProviderID": "provider_rate"}
NUMERIC = BASE_NUMERIC + tuple(RATE_FEATURES.values())
# Denial rates of a group are shrunk toward the overall rate as if this many
# claims at the overall rate had been seen too; denials are rare.
RATE_PRIOR_WEIGHT = 500.0
RATE_FOLDS = 5
# Charges above this amount are rare and denied more often, the more the larger they are.
LARGE_CHARGE = 1000.0


def claim_features(silver_claims: DataFrame, silver_transactions: DataFrame) -> DataFrame:
    """One row per current claim: status, label (NULL for unlabelled) and features."""
    emr_site = F.lit(None).cast("string")
    for claim_site, site in CLAIM_SITE_TO_EMR.items():
        emr_site = F.when(F.col("Datasource") == claim_site, F.lit(site)).otherwise(emr_site)
    c = (silver_claims.filter(F.col("is_current") & F.col("ClaimID").isNotNull())
         .select("ClaimID", F.lower(F.trim("ClaimStatus")).alias("status"), "PayorID", "PayorType", "DeptID",
                 "ProviderID", "Datasource", F.col("TransactionID").alias("_trx"), emr_site.alias("_site"),
                 text_money("ClaimAmount").cast("double").alias("claim_amount"),
                 text_money("Deductible").cast("double").alias("deductible"),
                 text_money("Coinsurance").cast("double").alias("coinsurance"),
                 text_money("Copay").cast("double").alias("copay"),
                 F.datediff("ClaimDate", "ServiceDate").cast("double").alias("claim_lag_days")))
    t = (silver_transactions.filter(F.col("is_current") & F.col("SRC_TransactionID").isNotNull())
         .select(F.col("SRC_TransactionID").alias("_t_trx"), F.col("Datasource").alias("_t_site"),
                 "VisitType", "LineOfBusiness", "AmountType", F.col("Amount").alias("charge")))
    j = c.join(t, (c["_trx"] == t["_t_trx"]) & (c["_site"] == t["_t_site"]), "left")
    label = F.lit(None).cast("double")
    for status, value in LABELS.items():
        label = F.when(F.col("status") == status, F.lit(value)).otherwise(label)
    out = (j.withColumn("label", label)
            .withColumn("log_amount", F.log1p(F.greatest(F.coalesce("claim_amount", F.lit(0.0)), F.lit(0.0))))
            .withColumn("large_charge", (F.col("charge") > LARGE_CHARGE).cast("double"))
            .withColumn("claim_above_charge", (F.col("claim_amount") > F.col("charge") + 0.005).cast("double"))
            .withColumn("log_over_large", F.log(F.greatest(F.col("charge") / LARGE_CHARGE, F.lit(1.0)))))
    for n in BASE_NUMERIC:
        out = out.withColumn(n, F.coalesce(F.col(n).cast("double"), F.lit(0.0)))
    for cat in CATEGORICAL:
        out = out.withColumn(cat, F.coalesce(F.col(cat), F.lit("(none)")))
    return out.drop("_trx", "_site", "_t_trx", "_t_site")


def in_training_split(fraction: float = 0.8, seed: int = 7):
    bucket = F.abs(F.xxhash64(F.col("ClaimID"), F.lit(seed))) % 1000
    return bucket < int(fraction * 1000)


def with_group_rates(features: DataFrame, trained: Column) -> DataFrame:
    """Add the denial rate of each claim's payor, department and provider as the
    log of its ratio to the overall rate (0: as usual), learned from the rows
    that ``trained`` selects.

    Those rows get rates from the other folds only. Otherwise each one would see
    its own label in its features, and the model would trust chance."""
    fold = F.when(trained, F.pmod(F.xxhash64("ClaimID", F.lit("fold")), F.lit(RATE_FOLDS)).cast("int")).otherwise(-1)
    out = features.withColumn("_fold", F.coalesce(fold, F.lit(-1)))
    train = out.filter("_fold >= 0")
    overall = train.agg(F.avg("label")).first()[0]
    if not overall:
        return out.select(*features.columns, *[F.lit(0.0).alias(name) for name in RATE_FEATURES.values()])
    for group, name in RATE_FEATURES.items():
        folds = (train.filter(F.col(group).isNotNull()).groupBy(group, "_fold")
                 .agg(F.sum("label").alias("denied"), F.count(F.lit(1)).alias("claims")))
        rate = (F.sum("denied") + overall * RATE_PRIOR_WEIGHT) / (F.sum("claims") + RATE_PRIOR_WEIGHT)
        rates = (folds.withColumn("_for", F.explode(F.sequence(F.lit(-1), F.lit(RATE_FOLDS - 1)))).filter("_for != _fold")
                 .groupBy(group, F.col("_for").alias("_fold")).agg(F.log(rate / overall).alias(name)))
        out = out.join(broadcast_if_small(rates), [group, "_fold"], "left").withColumn(name, F.coalesce(name, F.lit(0.0)))
    return out.drop("_fold")


def fit_denial_model(labelled: DataFrame) -> PipelineModel:
    idx = StringIndexer(inputCols=list(CATEGORICAL), outputCols=[f"{c}_i" for c in CATEGORICAL], handleInvalid="keep")
    enc = OneHotEncoder(inputCols=[f"{c}_i" for c in CATEGORICAL], outputCols=[f"{c}_v" for c in CATEGORICAL],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in CATEGORICAL] + list(NUMERIC), outputCol="features")
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01,
                            elasticNetParam=0.0, standardization=True)
    return Pipeline(stages=[idx, enc, vec, lr]).fit(labelled)


def p_denial(model: PipelineModel, rows: DataFrame) -> DataFrame:
    scored = model.transform(rows)
    return scored.select("ClaimID", vector_to_array("probability")[1].alias("p_denial"), "label")


def score_open_claims(features: DataFrame, model_path: str, fraction: float = 0.8,
                      seed: int = 7) -> tuple[DataFrame, PipelineModel]:
    """Fit on the training split, save the model to ``model_path`` and score
    the open claims with the saved model. Returns the scores and the model."""
    trained = F.col("label").isNotNull() & in_training_split(fraction, seed)
    rated = with_group_rates(features, trained)
    # Model fitting passes over the training rows several times; keep them
    # materialized for the duration of the fit.
    fit_rows = rated.filter(trained).persist()
    fit_denial_model(fit_rows).write().overwrite().save(model_path)
    fit_rows.unpersist()
    # The saved model carries no training summary, so scoring tasks do not
    # need to serialize anything tied to the session that fitted it.
    model = PipelineModel.load(model_path)
    open_claims = rated.filter(F.col("status").isin(*OPEN_STATUSES))
    return p_denial(model, open_claims).select("ClaimID", "p_denial"), model


def holdout_auc(features: DataFrame, model: PipelineModel, fraction: float = 0.8, seed: int = 7) -> float:
    """Area under the ROC curve on the labelled claims left out of training."""
    labelled, split = F.col("label").isNotNull(), in_training_split(fraction, seed)
    held = with_group_rates(features, labelled & split).filter(labelled & ~split)
    scored = model.transform(held)
    return BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                         metricName="areaUnderROC").evaluate(scored)


def claim_denial_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Denial probability of every open claim, from a model fitted on all resolved
    claims. It ranks weakly: expect an area under the ROC curve of about 0.65."""
    lake = Lake.fresh(spark, "claim_denial_risk")
    # Training, rate encoding and scoring all read the features; write them
    # once so the claim and transaction histories are not recomputed.
    path = lake.path("features", "claims")
    claim_features(G.first_load_claims(spark, source_dir),
                   G.first_load_transactions(spark, source_dir)).write.mode("overwrite").parquet(path)
    scored, _ = score_open_claims(spark.read.parquet(path), lake.path("models", "claim_denial"), fraction=1.0)
    return scored
