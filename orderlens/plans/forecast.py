"""Sales series, forecast features, the four learners, their ensemble and seller reports."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import format_money, format_percent, safe_ratio
from ..operators import forecast, series
from .base import load_wide
from ..session import checkpointed, scratch_path

KEY = ["seller_id", "category", "month"]


def _series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lagged monthly series, checkpointed: totals, scaling and reports all read it."""
    return checkpointed(series.monthly_series(load_wide(spark, data_dir)))


def monthly_sales_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per seller and English category with the previous observed month's sales."""
    return _series(spark, data_dir).drop("_sales_dec")


def major_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category totals over the lagged series and whether they reach 1000."""
    return series.category_totals(_series(spark, data_dir))


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.feature_rows(_series(spark, data_dir))


def sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast rows: major-category series with standardised previous sales, year and month."""
    return _features(spark, data_dir).drop("_sales_dec")


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature rows with is_test, checkpointed: every learner reads the same rows."""
    return checkpointed(series.train_test_split(_features(spark, data_dir)))


def sales_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministic 80/20 split (seed 42) of the forecast rows."""
    return series.train_test_split(_features(spark, data_dir)).select(*KEY, "is_test")


def forecast_gbt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (200 x depth 3, rate 0.1) predicting the test rows."""
    return forecast.fit_predict(_split(spark, data_dir), "gbt")


def forecast_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest (200 x depth 3) predicting the test rows."""
    return forecast.fit_predict(_split(spark, data_dir), "forest")


def forecast_gbt_sub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with 70 % row subsampling predicting the test rows."""
    return forecast.fit_predict(_split(spark, data_dir), "gbt_sub")


def forecast_linear(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinary least squares on the three standardised features."""
    return forecast.fit_predict(_split(spark, data_dir), "linear")


def ensemble_predictions(split: DataFrame, trees: int = forecast.TREES, kinds: list[str] = forecast.KINDS) -> DataFrame:
    """The learners' test predictions side by side, with their mean."""
    train, found = split.where(~F.col("is_test")), split.where("is_test").select(*KEY, "monthly_sales", *forecast.FEATURES)
    for kind in kinds:
        found = forecast.with_forecast(train, found, kind, trees, f"pred_{kind}")
    return found.drop(*forecast.FEATURES).withColumn("ensemble", sum(F.col(f"pred_{k}") for k in kinds) / len(kinds))


def sales_forecast_ensemble(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four learners' predictions per test row and their mean."""
    return ensemble_predictions(_split(spark, data_dir))


def rmse_table(ensemble: DataFrame) -> DataFrame:
    """Root mean squared error of every column pred_<learner> and of their mean."""
    models = [c.removeprefix("pred_") for c in ensemble.columns if c.startswith("pred_")] + ["ensemble"]
    cols = {m: ("ensemble" if m == "ensemble" else f"pred_{m}") for m in models}
    agg = ensemble.agg(F.count(F.lit(1)).alias("test_rows"),
                       *[F.sqrt(F.avg((F.col(c) - F.col("monthly_sales")) ** 2)).alias(m)
                         for m, c in cols.items()])
    return agg.select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("model"), F.col(m).alias("rmse"), F.col("test_rows"))
        for m in models])).alias("r")).select("r.model", "r.rmse", "r.test_rows")


def forecast_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root mean squared error of each learner and of the ensemble on the test rows."""
    return rmse_table(sales_forecast_ensemble(spark, data_dir))


def publish_all_learners(spark: SparkSession, data_dir: str, path: str, trees: int = forecast.TREES) -> None:
    """Write the test predictions of three kinds of boosted trees and a neural network, and the errors of each, below ``path``."""
    ensemble_predictions(_split(spark, data_dir), trees, forecast.ALL_KINDS).write.parquet(f"{path}/forecast")
    rmse_table(spark.read.parquet(f"{path}/forecast")).write.parquet(f"{path}/errors")


def sales_forecast_all_learners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of plain, histogram and symmetric boosted trees and a neural network per test row, and their mean."""
    path = scratch_path(spark, "all-learners")
    publish_all_learners(spark, data_dir, path)
    return spark.read.parquet(f"{path}/forecast")


def publish_next_month_forecast(spark: SparkSession, data_dir: str, path: str, trees: int = forecast.TREES) -> None:
    """Write next month's forecast and, as its measure, each model's error on the latest month below ``path``.

    For the errors the models are fitted on the months before the latest one,
    for the forecast on all months; Spark runs both sets of fits side by side.
    """
    rows = _series(spark, data_dir)
    known = checkpointed(series.feature_rows(rows))
    latest = known.select(F.max("month")).scalar()
    past = checkpointed(known.withColumn("is_test", F.col("month") == latest))
    split = checkpointed(known.withColumn("is_test", F.lit(False))
                         .unionByName(series.next_month_rows(rows).withColumn("is_test", F.lit(True))))
    with ThreadPoolExecutor(max_workers=2) as pool:
        errors, coming = pool.map(lambda rows: ensemble_predictions(rows, trees), (past, split))
    rmse_table(errors).write.parquet(f"{path}/errors")
    (coming.withColumnRenamed("monthly_sales", "last_sales")
     .select(*KEY, "last_sales", *[f"pred_{kind}" for kind in forecast.KINDS], "ensemble").write.parquet(f"{path}/forecast"))


def next_month_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next month's sales of every seller and major category, by each learner and their mean."""
    path = scratch_path(spark, "next-month")
    publish_next_month_forecast(spark, data_dir, path)
    return spark.read.parquet(f"{path}/forecast")


def sales_report(features: DataFrame, top: int = 10) -> DataFrame:
    """Per seller: top categories by historical sales, then one 'Other' row (position top+1)."""
    per = (features.groupBy("seller_id", "category").agg(F.sum("_sales_dec").alias("_total")))
    rank = F.row_number().over(Window.partitionBy("seller_id")
                               .orderBy(F.col("_total").desc(), F.col("category")))
    ranked = per.withColumn("_rn", rank)
    placed = ranked.select(
        "seller_id",
        F.when(F.col("_rn") <= top, F.col("_rn")).otherwise(F.lit(top + 1)).alias("position"),
        F.when(F.col("_rn") <= top, F.col("category")).otherwise(F.lit("Other")).alias("category"),
        "_total")
    zero_other = (per.select("seller_id").distinct()
                  .select("seller_id", F.lit(top + 1).alias("position"),
                          F.lit("Other").alias("category"),
                          F.lit(0).cast(per.schema["_total"].dataType).alias("_total")))
    rows = (placed.unionByName(zero_other)
            .groupBy("seller_id", "position", "category").agg(F.sum("_total").alias("_sales")))
    seller_total = F.sum("_sales").over(Window.partitionBy("seller_id"))
    return rows.select("seller_id", F.col("position").cast("int"), "category",
                       F.col("_sales").cast("double").alias("sales"),
                       safe_ratio(F.col("_sales").cast("double"), seller_total.cast("double")).alias("share"),
                       "_sales")


def seller_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller: sales per major category, shares, top ten and one 'Other' row."""
    return sales_report(_features(spark, data_dir)).drop("_sales")


def summary_text(report: DataFrame, rmse: F.Column) -> DataFrame:
    line = F.concat(F.col("category"), F.lit(": $"), format_money(F.col("_sales")), F.lit(" ("),
                    F.coalesce(format_percent(F.col("share")), F.lit("-")), F.lit("%)\n"))
    per_seller = (report.groupBy("seller_id")
                  .agg(F.sum("_sales").alias("_total"),
                       F.array_sort(F.collect_list(F.struct("position", line.alias("line"))))
                       .alias("_lines")))
    header = F.concat(F.lit("Total Predicted Sales: $"), format_money(F.col("_total")),
                      F.lit(" | Ensemble RMSE: "), format_money(rmse), F.lit(" USD\n"))
    body = F.array_join(F.transform("_lines", lambda x: x["line"]), "")
    return per_seller.select("seller_id", rmse.alias("rmse"), F.concat(header, body).alias("summary"))


def seller_sales_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller, the sales report as text with the ensemble's error in the header."""
    split = _split(spark, data_dir)
    rmse = (rmse_table(ensemble_predictions(split)).where(F.col("model") == "ensemble")
            .select("rmse").first()[0])
    report = sales_report(split)
    return summary_text(report, F.lit(float(rmse)))
