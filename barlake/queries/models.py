"""Learned views over the price store: return clusters, a next-day direction
model and anomaly scores for landed bars.

Features are built with windows and aggregations and saved once, since
fitting and scoring read them many times; the learners are Spark ML
estimators, so training is distributed and iterative on the executors.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.functions.layout import TRADING_DAYS
from barlake.operators.views import LakeViews
from barlake.queries.analytics import INDEX_TICKER, series, with_returns
from barlake.sinks.saved import saved
from barlake.sources.lake import read_lake

JOBS = ("symbol_return_clusters", "next_day_direction_model", "bar_anomaly_scores")

N_CLUSTERS = 4
SEED = 7
HOLDOUT_SHARE = 0.2
# A bar is scored by its largest robust z-score; 1.4826 * MAD estimates a
# standard deviation for normally distributed values.
MAD_SCALE = 1.4826
#: Join keys that the bars of one symbol are spread over.
SALTS = 32


def symbol_return_clusters(spark: SparkSession, lake_path: str, k: int = N_CLUSTERS) -> DataFrame:
    """Tickers grouped by similar daily-return behaviour with k-means on
    standardised features: mean return, annualised volatility, correlation
    and beta to the index, worst daily return and share of up days."""
    r = with_returns(series(spark, lake_path), ["ticker"]).where(F.col("log_ret").isNotNull())
    idx = r.where(F.col("ticker") == INDEX_TICKER).select("date", F.col("log_ret").alias("idx_ret"))
    with_idx = r.join(idx, "date", "left")
    feats = with_idx.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n_returns"),
        F.avg("log_ret").alias("mean_ret"),
        (F.stddev_samp("log_ret") * F.lit(math.sqrt(TRADING_DAYS))).alias("vol"),
        F.coalesce(F.corr("log_ret", "idx_ret"), F.lit(0.0)).alias("corr_index"),
        F.coalesce(F.covar_samp("log_ret", "idx_ret") / F.var_samp("idx_ret"), F.lit(0.0)).alias("beta"),
        F.min("log_ret").alias("worst_ret"),
        F.avg((F.col("log_ret") > 0).cast("double")).alias("up_share"),
    ).where(F.col("n_returns") >= 20).na.fill(0.0)
    cols = ["mean_ret", "vol", "corr_index", "beta", "worst_ret", "up_share"]
    feats = saved(feats, "return_features")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        KMeans(k=k, seed=SEED, featuresCol="features", predictionCol="cluster", maxIter=50),
    ]).fit(feats)
    out = model.transform(feats)
    return out.select("ticker", F.col("cluster").cast("int"), "n_returns", *cols)


def direction_features(s: DataFrame) -> DataFrame:
    """Per ticker and date: recent returns, rolling volatility, volume ratio,
    and the label (the next return is positive)."""
    r = with_returns(s, ["ticker"])
    w = Window.partitionBy("ticker").orderBy("date")
    feats = r.select(
        "ticker", "date", "ret",
        *[F.lag("ret", i).over(w).alias(f"ret_lag{i}") for i in range(1, 5)],
        F.stddev_samp("log_ret").over(w.rowsBetween(-19, 0)).alias("vol20"),
        F.try_divide(F.col("volume"), F.avg("volume").over(w.rowsBetween(-20, -1))).alias("volume_ratio"),
        F.lead("ret").over(w).alias("next_ret"),
    )
    needed = ["ret", "ret_lag1", "ret_lag2", "ret_lag3", "ret_lag4", "vol20", "volume_ratio", "next_ret"]
    clean = feats.dropna(subset=needed)
    return clean.withColumn("label", (F.col("next_ret") > 0).cast("double"))


def next_day_direction_model(spark: SparkSession, lake_path: str) -> DataFrame:
    """Logistic regression of next-day direction, trained on earlier dates
    and scored on the latest 20% of dates (a time split, no look-ahead)."""
    data = direction_features(series(spark, lake_path))
    dated = data.withColumn("date_num", F.datediff("date", F.lit("1970-01-01").cast("date")).cast("double"))
    dated = saved(dated, "direction_features")
    cutoff = dated.approxQuantile("date_num", [1 - HOLDOUT_SHARE], 0.001)[0]
    train = dated.where(F.col("date_num") < cutoff)
    test = dated.where(F.col("date_num") >= cutoff)
    cols = ["ret", "ret_lag1", "ret_lag2", "ret_lag3", "ret_lag4", "vol20", "volume_ratio"]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ]).fit(train)
    scored = model.transform(test)
    return scored.select(
        "ticker", "date", "label",
        vector_to_array("probability")[1].alias("p_up"),
        F.col("prediction"),
    )


def join_per_symbol(bars: DataFrame, values: DataFrame) -> DataFrame:
    """Add each symbol's ``values`` to its bars. The values are copied to every
    salt, so the bars of a symbol that fills much of the lake spread over tasks."""
    copies = values.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return bars.join(copies, ["provider", "symbol", "salt"])


def bar_anomaly_scores(spark: SparkSession, lake_path: str) -> DataFrame:
    """Every good landed bar scored by how far its close change, range and
    volume sit from its symbol's own typical values (robust z-scores from
    approximate medians and median absolute deviations)."""
    bars = LakeViews(read_lake(spark, lake_path)).good_bars
    per_file = Window.partitionBy("provider", "run_id", "file_name").orderBy("date", "line_no")
    feats = bars.select(
        "provider", "run_id", "symbol", "line_no", "date",
        F.log(F.try_divide(F.col("close"), F.lag("close").over(per_file))).alias("change"),
        F.log(F.try_divide(F.col("high"), F.col("low"))).alias("range"),
        F.log1p("volume").alias("log_volume"),
        F.pmod(F.xxhash64("run_id", "line_no"), F.lit(SALTS)).cast("int").alias("salt"),
    )
    feats = saved(feats, "bar_features")
    names = ["change", "range", "log_volume"]
    med = feats.groupBy("provider", "symbol").agg(
        *[F.percentile_approx(n, 0.5, 1000).alias(f"{n}_med") for n in names]
    )
    dev = join_per_symbol(feats, med)
    mad = dev.groupBy("provider", "symbol").agg(
        *[F.percentile_approx(F.abs(F.col(n) - F.col(f"{n}_med")), 0.5, 1000).alias(f"{n}_mad") for n in names]
    )
    scored = join_per_symbol(dev, mad)
    z = {
        n: F.try_divide(F.abs(F.col(n) - F.col(f"{n}_med")), F.lit(MAD_SCALE) * F.col(f"{n}_mad"))
        for n in names
    }
    zs = F.array(*[F.when(F.col(f"{n}_mad") > 0, z[n]) for n in names])
    score = F.array_max(F.filter(zs, lambda x: x.isNotNull()))
    top = F.when(score == z["change"], "change").when(score == z["range"], "range").when(
        score == z["log_volume"], "log_volume"
    )
    return scored.select(
        "provider", "run_id", "symbol", "line_no", "date",
        F.coalesce(score, F.lit(0.0)).alias("score"), top.alias("main_feature"),
    )
