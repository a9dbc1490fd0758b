"""Predictive models: churn classification, next-year spend, k-means segments.

Features are built with DataFrame aggregates from purchases dated on or before
the labels' cutoff date; models are Spark ML estimators, so training and
scoring run on the executors.  Customers with ``customer_id mod 5 = 0`` are
held out for testing and never used in training.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.exact import round_ratio
from ..operators.profile import attach_one_row
from ..operators.ranking import ROWS_PER_BUCKET, descending_running_total
from ..session import checkpoint_root

NUMERIC_FEATURES = [
    "recency_days", "tenure_days", "n_purchases", "revenue", "avg_order", "active_days",
    "n_90d", "n_180d", "n_365d", "rev_90d", "rev_365d", "days_since_signup", "n_categories",
]


def customer_features(outcomes: DataFrame, customers: DataFrame, tx: DataFrame) -> DataFrame:
    """One feature row per labelled customer, from purchases up to their cutoff date."""
    labelled = outcomes.select("customer_id", "cutoff_date")
    rows = (
        tx.filter(F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull())
        .join(labelled, "customer_id", "inner")
        .filter(F.col("transaction_date") <= F.col("cutoff_date"))
    )
    age = F.datediff("cutoff_date", "transaction_date")
    amt = F.coalesce(F.col("gross_amount"), F.lit(0)).cast("double")
    per = rows.groupBy("customer_id").agg(
        F.min(age).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count(F.lit(1)).alias("n_purchases"),
        F.sum(amt).alias("revenue"),
        F.count_distinct("transaction_date").alias("active_days"),
        F.sum(F.when(age < 90, 1).otherwise(0)).alias("n_90d"),
        F.sum(F.when(age < 180, 1).otherwise(0)).alias("n_180d"),
        F.sum(F.when(age < 365, 1).otherwise(0)).alias("n_365d"),
        F.sum(F.when(age < 90, amt).otherwise(0.0)).alias("rev_90d"),
        F.sum(F.when(age < 365, amt).otherwise(0.0)).alias("rev_365d"),
        F.count_distinct("category").alias("n_categories"),
    )
    master = customers.select("customer_id", "acquisition_channel", "registration_date")
    out = (
        outcomes.join(per, "customer_id", "left")
        .join(master, "customer_id", "left")
        .withColumn("avg_order", F.col("revenue") / F.col("n_purchases"))
        .withColumn("days_since_signup", F.datediff("cutoff_date", "registration_date"))
        .withColumn("is_test", F.pmod(F.col("customer_id"), F.lit(5)) == 0)
        .withColumn("channel", F.coalesce(F.col("acquisition_channel"), F.lit("UNKNOWN")))
    )
    # A customer without purchases has been idle since sign-up (or longer than the data).
    out = out.withColumn("recency_days", F.coalesce("recency_days", "days_since_signup", F.lit(3650)))
    return out.fillna(0, [c for c in NUMERIC_FEATURES if c != "recency_days"])


def _computed_once(df: DataFrame) -> DataFrame:
    """``df`` written to the checkpoint folder, as fitting and scoring read it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def _assembler_stages():
    indexer = StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=NUMERIC_FEATURES + ["channel_ix"], outputCol="features", handleInvalid="keep")
    return [indexer, assembler]


def churn_classifier(outcomes, customers, tx, model_path: str | None = None, seed: int = 42) -> DataFrame:
    """Probability of no purchase in the year after the cutoff, for every labelled customer."""
    feats = _computed_once(customer_features(outcomes, customers, tx).withColumn("label", F.col("churned_next_year").cast("double")))
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=30, maxDepth=4, stepSize=0.15, seed=seed)
    model = Pipeline(stages=[*_assembler_stages(), gbt]).fit(feats.filter(~F.col("is_test")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(feats)
    return scored.select(
        "customer_id", vector_to_array("probability")[1].alias("churn_probability"), "is_test"
    )


def classifier_evaluation(
    scored: DataFrame, outcomes: DataFrame, customers: DataFrame, threshold: float = 0.5, rows_per_bucket: int = ROWS_PER_BUCKET
) -> DataFrame:
    """Quality of churn probabilities on the held-out customers, per acquisition
    channel and over all channels (the row with a NULL channel).

    ``auc`` is the area under the ROC curve as the Mann-Whitney statistic: the
    share of (churned, retained) pairs where the churned customer has the
    higher probability, ties counting half.  It is summed over distinct
    probabilities with running counts of retained customers, so no pairs are
    formed and no group is sorted in one task.  ``precision``, ``recall`` and
    ``accuracy`` flag churn at ``probability >= threshold``.
    """
    channel = F.coalesce(F.col("acquisition_channel"), F.lit("UNKNOWN"))
    rows = _computed_once(
        scored.filter(F.col("is_test"))
        .select("customer_id", "churn_probability")
        .join(outcomes.select("customer_id", F.col("churned_next_year").cast("int").alias("_y")), "customer_id")
        .filter(F.col("_y").isNotNull())
        .join(customers.select("customer_id", "acquisition_channel"), "customer_id", "left")
    )
    # Each customer counts in its channel's group and in the all-channels group.
    grouped = rows.select(
        "churn_probability",
        "_y",
        F.explode(
            F.array(
                F.struct(F.lit(False).alias("_all"), channel.alias("_ch")),
                F.struct(F.lit(True).alias("_all"), F.lit("").alias("_ch")),
            )
        ).alias("_g"),
    ).select("_g._all", "_g._ch", "churn_probability", "_y")
    groups = ["_all", "_ch"]
    flagged = F.col("churn_probability") >= F.lit(threshold)
    totals = grouped.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_y").alias("_pos"),
        F.sum(F.when(flagged & (F.col("_y") == 1), 1).otherwise(0)).alias("_tp"),
        F.sum(F.when(flagged & (F.col("_y") == 0), 1).otherwise(0)).alias("_fp"),
        F.sum(F.when(~flagged & (F.col("_y") == 0), 1).otherwise(0)).alias("_tn"),
    )
    values = grouped.groupBy(*groups, "churn_probability").agg(
        F.sum("_y").alias("pos"), F.sum(1 - F.col("_y")).alias("neg")
    )
    running = descending_running_total(values, "churn_probability", ["neg"], groups, rows_per_bucket)
    # 2 x (pairs won + half the tied pairs), kept in integers.  The totals
    # hold one row per channel plus the all-channels row.
    neg_totals = totals.select(*groups, (F.col("customers") - F.col("_pos")).alias("_neg_total"))
    won = running.join(F.broadcast(neg_totals), groups).select(
        *groups, (2 * F.col("pos") * (F.col("_neg_total") - F.col("cum_neg")) + F.col("pos") * F.col("neg")).alias("_w")
    )
    wins = won.groupBy(*groups).agg(F.sum("_w").alias("_w2"))
    # One row per channel, plus the all-channels row, on each side.
    out = totals.join(F.broadcast(wins), groups, "left")
    pos, n = F.col("_pos"), F.col("customers")
    neg = n - pos
    tp, fp, tn = F.col("_tp"), F.col("_fp"), F.col("_tn")

    def ratio(a, b):
        return F.when(b > 0, round_ratio(a, b, 4))

    return out.select(
        F.when(~F.col("_all"), F.col("_ch")).alias("acquisition_channel"),
        n.cast("bigint").alias("customers"),
        pos.cast("bigint").alias("churned"),
        F.when((pos > 0) & (neg > 0), round_ratio(F.col("_w2"), 2 * pos * neg, 4)).alias("auc"),
        ratio(tp, tp + fp).alias("precision"),
        ratio(tp, pos).alias("recall"),
        ratio(tp + tn, n).alias("accuracy"),
        "_all",
    ).orderBy("_all", "acquisition_channel").drop("_all")


def next_year_spend_regression(outcomes, customers, tx, model_path: str | None = None) -> DataFrame:
    """Predicted spend in the year after the cutoff, for labelled customers with known spend."""
    known = outcomes.filter(F.col("next_year_spend").isNotNull())
    feats = _computed_once(customer_features(known, customers, tx).withColumn("label", F.col("next_year_spend").cast("double")))
    # Spend is heavy-tailed; a ridge-regularized linear model on trailing spend
    # and activity generalizes better than trees fitted to a few large buyers.
    lin = LinearRegression(labelCol="label", featuresCol="features", regParam=0.1, elasticNetParam=0.0)
    model = Pipeline(stages=[*_assembler_stages(), lin]).fit(feats.filter(~F.col("is_test")))
    if model_path:
        model.write().overwrite().save(model_path)
    return model.transform(feats).select(
        "customer_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_spend"), "is_test"
    )


def load_model(path: str) -> PipelineModel:
    return PipelineModel.load(path)


def kmeans_features(scores: DataFrame) -> DataFrame:
    """Standardized ln(1 + x) of recency, frequency and non-negative monetary value."""
    base = scores.filter(F.col("recency_days").isNotNull() & F.col("monetary_exact").isNotNull()).select(
        "customer_id",
        F.log1p(F.col("recency_days").cast("double")).alias("f0"),
        F.log1p(F.col("frequency").cast("double")).alias("f1"),
        F.log1p(F.greatest(F.col("monetary_exact").cast("double"), F.lit(0.0))).alias("f2"),
    )
    stats = base.agg(*[x for c in ("f0", "f1", "f2") for x in (F.avg(c).alias(f"m{c}"), F.stddev_pop(c).alias(f"s{c}"))])
    joined = attach_one_row(base, stats)
    scaled = [
        F.when(F.col(f"s{c}") > 0, (F.col(c) - F.col(f"m{c}")) / F.col(f"s{c}")).otherwise(F.col(c) - F.col(f"m{c}")).alias(c)
        for c in ("f0", "f1", "f2")
    ]
    return joined.select("customer_id", *scaled)


def customer_kmeans_segments(scores: DataFrame, k: int = 5, seed: int = 42, max_rounds: int = 1000) -> DataFrame:
    """k-means clusters of customers on standardized log RFM features.

    Spark ML's k-means|| gives the starting centres; Lloyd rounds then run to
    a fixed point (no assignment changes), where each centre is exactly the
    mean of its members.  Each round is one distributed aggregate; only the
    k centres travel to the driver.  Raises ``RuntimeError`` if ``max_rounds``
    don't reach it.
    """
    feats = kmeans_features(scores).persist()
    vec = VectorAssembler(inputCols=["f0", "f1", "f2"], outputCol="features").transform(feats)
    model = KMeans(k=k, seed=seed, maxIter=50, tol=0.0, featuresCol="features").fit(vec)
    centres = [tuple(float(x) for x in c) for c in model.clusterCenters()]

    def assign(df: DataFrame, cs) -> DataFrame:
        d2 = [sum((F.col(f"f{j}") - F.lit(c[j])) ** 2 for j in range(3)) for c in cs]
        best = F.lit(0)
        best_d = d2[0]
        for i in range(1, len(cs)):
            best = F.when(d2[i] < best_d, F.lit(i)).otherwise(best)
            best_d = F.least(best_d, d2[i])
        return df.withColumn("cluster", best.cast("int")).withColumn("_d2", best_d)

    for _ in range(max_rounds):
        means = assign(feats, centres).groupBy("cluster").agg(*[F.avg(f"f{j}").alias(f"c{j}") for j in range(3)]).collect()
        new = list(centres)
        for r in means:
            new[r["cluster"]] = (r["c0"], r["c1"], r["c2"])
        if all(abs(a - b) <= 1e-12 * max(1.0, abs(a)) for c0, c1 in zip(new, centres) for a, b in zip(c0, c1)):
            centres = new
            break
        centres = new
    else:
        raise RuntimeError(f"k-means centres still move after {max_rounds} rounds")
    out = assign(feats, centres).select("customer_id", "cluster", F.sqrt("_d2").alias("distance"))
    return out


def test_auc(predictions: DataFrame, outcomes: DataFrame) -> float:
    """Area under the ROC curve of churn_probability on the held-out rows."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    rows = predictions.filter("is_test").join(outcomes.select("customer_id", "churned_next_year"), "customer_id")
    rows = rows.select(F.col("churn_probability").alias("rawPrediction"), F.col("churned_next_year").cast("double").alias("label"))
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(rows)


def test_r2(predictions: DataFrame, outcomes: DataFrame) -> float:
    """1 - SSE / SST on held-out rows, deviations taken from the training rows' mean target."""
    rows = predictions.join(outcomes.select("customer_id", F.col("next_year_spend").cast("double").alias("y")), "customer_id")
    mean = rows.filter(~F.col("is_test")).agg(F.avg("y")).first()[0]
    test = rows.filter("is_test").agg(
        F.sum((F.col("y") - F.col("predicted_spend")) ** 2).alias("sse"), F.sum((F.col("y") - F.lit(mean)) ** 2).alias("sst")
    ).first()
    return 1.0 - test["sse"] / test["sst"]
