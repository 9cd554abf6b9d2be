"""Baseline models trained on the lake slices with Spark ML.

Each trainer builds features known at prediction time (no column derived
from the future), splits rows deterministically by a hash into train and
held-out sets (a customer's purchases stay together, since their labels
overlap), fits a Spark ML pipeline and reports held-out quality next to a
trivial baseline, so a team can see whether the label is learnable before
investing in richer features.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

REPORT_COLUMNS = ["Model", "Label", "TrainRows", "TestRows", "Metric", "Value", "Baseline"]

# Share of rows held out for evaluation.
HOLDOUT_PERCENT = 20


def _split(df: DataFrame, key_cols: list[str]) -> tuple[DataFrame, DataFrame]:
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in key_cols]), F.lit(100))
    tagged = df.withColumn("_test", bucket < HOLDOUT_PERCENT)
    return tagged.where(~F.col("_test")), tagged.where(F.col("_test"))


def days_since_previous_purchase(days: DataFrame, entity: str, day_col: str) -> DataFrame:
    """Per (entity, day): days since the entity's previous purchase day (NULL if first).

    Computed over distinct entity-days, so a busy customer holds one row per day.
    """
    distinct_days = days.select(entity, day_col).distinct()
    w = Window.partitionBy(entity).orderBy(day_col)
    return distinct_days.withColumn(
        "DaysSincePrevious", F.datediff(F.col(day_col), F.lag(day_col).over(w)))


def _report(model: str, label: str, train_rows: int, test_rows: int, metric: str,
            value: float, baseline: float, spark) -> DataFrame:
    return spark.createDataFrame(
        [(model, label, train_rows, test_rows, metric, float(value), float(baseline))],
        "Model string, Label string, TrainRows bigint, TestRows bigint, Metric string, "
        "Value double, Baseline double")


def _calendar_features(df: DataFrame, day_col: str) -> DataFrame:
    return (df.withColumn("month", F.month(day_col).cast("double"))
            .withColumn("weekday", F.weekday(day_col).cast("double")))


def train_repurchase_classifier(slice_rows: DataFrame) -> DataFrame:
    """Logistic regression for Recompra90Dias; held-out area under ROC."""
    gaps = days_since_previous_purchase(slice_rows, "ClienteKey", "DataVenda")
    rows = (slice_rows.join(gaps, ["ClienteKey", "DataVenda"], "left")
            .withColumn("gap", F.coalesce(F.col("DaysSincePrevious"), F.lit(9999)).cast("double"))
            .withColumn("first_purchase", F.col("DaysSincePrevious").isNull().cast("double"))
            .withColumn("amount", F.col("Valor").cast("double"))
            .withColumn("label", F.col("Recompra90Dias").cast("double")))
    rows = _calendar_features(rows, "DataVenda")
    train, test = _split(rows, ["ClienteKey"])
    features = ["amount", "gap", "first_purchase", "month", "weekday"]
    return _fit_classifier(train, test, features, "train_repurchase_classifier",
                           "Recompra90Dias")


def train_late_payment_classifier(slice_rows: DataFrame) -> DataFrame:
    """Logistic regression for Atraso30Dias from amounts, payment method and due date.

    Receipt date, days late and received amount describe the outcome and are
    never used as features.
    """
    rows = (slice_rows
            .withColumn("amount", F.col("ValorOriginal").cast("double"))
            .withColumn("method", F.coalesce(F.col("FormaPagamentoKey"), F.lit(0)).cast("double"))
            .withColumn("label", F.col("Atraso30Dias").cast("double")))
    rows = _calendar_features(rows, "DataVencimento").na.fill(0.0, ["month", "weekday"])
    train, test = _split(rows, ["RecebimentoID"])
    encoder = OneHotEncoder(inputCols=["method"], outputCols=["method_vec"],
                            handleInvalid="keep")
    return _fit_classifier(train, test, ["amount", "month", "weekday", "method_vec"],
                           "train_late_payment_classifier", "Atraso30Dias", [encoder])


def _fit_classifier(train: DataFrame, test: DataFrame, features: list[str], model: str,
                    label: str, stages: list | None = None) -> DataFrame:
    assembler = VectorAssembler(inputCols=features, outputCol="raw_features",
                                handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw_features", outputCol="features")
    lr = LogisticRegression(maxIter=50, regParam=0.01, featuresCol="features",
                            labelCol="label")
    fitted = Pipeline(stages=[*(stages or []), assembler, scaler, lr]).fit(train)
    scored = fitted.transform(test)
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored)
    counts = train.agg(F.count(F.lit(1)).alias("n")).first()["n"], test.count()
    # A constant score has an area under ROC of 0.5.
    return _report(model, label, counts[0], counts[1], "areaUnderROC", auc, 0.5,
                   train.sparkSession)


def train_revenue_regressor(slice_rows: DataFrame) -> DataFrame:
    """Linear regression for ValorProximos30Dias; held-out RMSE against the mean."""
    gaps = days_since_previous_purchase(slice_rows, "ClienteKey", "Dia")
    rows = (slice_rows.join(gaps, ["ClienteKey", "Dia"], "left")
            .withColumn("gap", F.coalesce(F.col("DaysSincePrevious"), F.lit(9999)).cast("double"))
            .withColumn("amount", F.col("ValorDia").cast("double"))
            .withColumn("label", F.col("ValorProximos30Dias").cast("double")))
    rows = _calendar_features(rows, "Dia")
    train, test = _split(rows, ["ClienteKey"])
    assembler = VectorAssembler(inputCols=["amount", "gap", "month", "weekday"],
                                outputCol="features", handleInvalid="keep")
    lr = LinearRegression(maxIter=50, regParam=0.01, featuresCol="features", labelCol="label")
    fitted = Pipeline(stages=[assembler, lr]).fit(train)
    scored = fitted.transform(test)
    rmse = RegressionEvaluator(labelCol="label", metricName="rmse").evaluate(scored)
    mean = train.agg(F.avg("label")).first()[0] or 0.0
    baseline = (test.agg(F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2))).first()[0]
                or 0.0)
    return _report("train_revenue_regressor", "ValorProximos30Dias", train.count(),
                   test.count(), "rmse", rmse, baseline, train.sparkSession)
