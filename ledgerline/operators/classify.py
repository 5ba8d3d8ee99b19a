"""Loan classifiers: fit, score and measure.

Models are ``pyspark.ml`` pipelines of a ``VectorAssembler`` over the six
unscaled features and one classifier. Training is distributed by MLlib: each
optimiser step of logistic regression and the linear SVM is one aggregation
over the cached training rows, and the forest grows all trees level by level
from per-partition split statistics. Scoring is a projection with the fitted
model broadcast to the tasks, so it scales with the table like any ``select``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.operators.loans import FEATURES, LABEL


def assembler(features: tuple[str, ...] = FEATURES, output: str = "features") -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol=output)


def feature_columns(encoded: DataFrame, features: tuple[str, ...] = FEATURES,
                    keep: tuple[str, ...] = ("loanID",)) -> DataFrame:
    """The assembled feature vector unpacked into doubles ``f0 .. f<n-1>``."""
    vec = assembler(features).transform(encoded)
    arr = vector_to_array("features")
    return vec.select(*keep, *[arr[i].alias(f"f{i}") for i in range(len(features))])


def logistic_estimator(reg_param: float = 0.01, max_iter: int = 1000, label: str = LABEL) -> LogisticRegression:
    """L2-regularised binary logistic regression with intercept and standardisation.

    It minimises the mean log-loss plus ``reg_param / 2 * sum((sd_j * w_j)^2)``,
    with ``sd_j`` the training standard deviation of feature ``j``.
    """
    return LogisticRegression(featuresCol="features", labelCol=label, predictionCol="prediction",
                              regParam=float(reg_param), maxIter=int(max_iter), elasticNetParam=0.0)


def forest_estimator(seed: int = 42, num_trees: int = 20, max_depth: int = 5,
                     label: str = LABEL) -> RandomForestClassifier:
    """Random forest: 20 Gini trees of depth 5 on bootstrap samples, sqrt(6)->3 features per node."""
    return RandomForestClassifier(featuresCol="features", labelCol=label, predictionCol="prediction",
                                  numTrees=num_trees, maxDepth=max_depth, impurity="gini",
                                  featureSubsetStrategy="auto", bootstrap=True, seed=int(seed))


def svm_estimator(reg_param: float = 0.01, max_iter: int = 10, label: str = LABEL) -> LinearSVC:
    """Hinge-loss linear classifier with intercept, standardised L2 penalty, capped iterations."""
    return LinearSVC(featuresCol="features", labelCol=label, predictionCol="prediction",
                     regParam=float(reg_param), maxIter=int(max_iter))


ESTIMATORS = {
    "logistic": logistic_estimator,
    "random_forest": forest_estimator,
    "linear_svm": svm_estimator,
}


def fit(train: DataFrame, model: str = "logistic", features: tuple[str, ...] = FEATURES, **params) -> PipelineModel:
    """Fit the assembler and one classifier on the training rows."""
    return Pipeline(stages=[assembler(features), ESTIMATORS[model](**params)]).fit(train)


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Input columns plus ``probability`` (P(outcome=1)), ``margin`` and ``prediction``.

    ``probability`` is NULL for the SVM, which has none; ``margin`` is the raw
    score of class 1 (the SVM's decision value, the forest's vote share, the
    logistic log-odds).
    """
    out = model.transform(df)
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")[1] if "probability" in out.columns else F.lit(None).cast("double")
    keep = [c for c in df.columns]
    return out.select(*keep, prob.alias("probability"), raw[1].alias("margin"),
                      F.col("prediction").cast("double").alias("prediction"))


def accuracy(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """One row: share of rows where prediction equals label (NaN when empty) and row count."""
    hit = (F.col(prediction).cast("double") == F.col(label).cast("double")).cast("double")
    return scored.agg(F.coalesce(F.avg(hit), F.lit(float("nan"))).alias("accuracy"),
                      F.count(F.lit(1)).alias("test_rows"))


def confusion_counts(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    """Four rows, zeros included: ``outcome``, ``prediction`` and their count ``n``."""
    agg = scored.agg(*[
        F.count_if((F.col(label) == o) & (F.col(prediction).cast("int") == p)).alias(f"c{o}{p}")
        for o in (0, 1) for p in (0, 1)])
    cells = [F.struct(F.lit(o).alias("outcome"), F.lit(p).alias("prediction"), F.col(f"c{o}{p}").alias("n"))
             for o in (0, 1) for p in (0, 1)]
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.outcome", "c.prediction", "c.n")


def risk_counts(scored: DataFrame, risky_label: int, by: str = LABEL) -> DataFrame:
    """Chart data: ``Risky`` (``by`` equals ``risky_label``) and ``Not risky`` counts.

    Always two rows, computed in one pass.
    """
    risky = F.col(by).cast("int") == F.lit(int(risky_label))
    agg = scored.agg(F.count_if(risky).alias("risky"), F.count_if(~risky).alias("not_risky"))
    return agg.select(F.explode(F.array(
        F.struct(F.lit("Risky").alias("category"), F.col("risky").alias("n")),
        F.struct(F.lit("Not risky").alias("category"), F.col("not_risky").alias("n")),
    )).alias("c")).select("c.category", "c.n")


def coefficients(spark: SparkSession, model: PipelineModel, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """A linear model's weights on the unscaled features, plus ``intercept``."""
    clf = model.stages[-1]
    rows = [(name, float(w)) for name, w in zip(features, clf.coefficients.toArray())]
    rows.append(("intercept", float(clf.intercept)))
    return spark.createDataFrame(rows, "term string, coefficient double")


def cross_validated_accuracy(train: DataFrame, fold_col: str, reg_params: list[float], folds: int = 5,
                             max_iter: int = 1000, parallelism: int = 2) -> list[tuple[float, float]]:
    """Mean held-out accuracy per regularisation strength over the given folds.

    ``fold_col`` holds each row's fold in ``[0, folds)``, so the folds follow
    the data's keys rather than a random draw.
    """
    lr = logistic_estimator(max_iter=max_iter)
    pipeline = Pipeline(stages=[assembler(), lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, [float(r) for r in reg_params]).build()
    evaluator = MulticlassClassificationEvaluator(labelCol=LABEL, predictionCol="prediction",
                                                  metricName="accuracy")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol=fold_col, numFolds=int(folds), parallelism=parallelism)
    model = cv.fit(train.withColumn(fold_col, F.col(fold_col).cast("int")))
    return [(pm[lr.regParam], float(m)) for pm, m in zip(grid, model.avgMetrics)]
