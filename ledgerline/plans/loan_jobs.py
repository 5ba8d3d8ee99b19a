"""Loan-risk jobs over the ``bank_risk`` table.

The flow every classifier shares: read the table by position, drop rows with
any NULL or NaN, encode to eight numeric columns, split 90/10 on a hash of the
loan id (seed 42), fit on the training side and score the test side. The keyed
split makes every result repeatable whatever the partitioning.

Each public ``(spark, tables_dir)`` function returns a DataFrame; those that
also write put their output in a fresh folder under the session's shared
checkpoint folder.
"""

from __future__ import annotations

import json
import logging
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.loans import in_training_split, keyed_fold
from ledgerline.operators import classify
from ledgerline.operators import loans as ops
from ledgerline.sources.sinks import write_ids, write_table
from ledgerline.sources.storage import cut_lineage, new_run_dir
from ledgerline.sources.tables import bind_by_position, read_catalog_table, read_table

log = logging.getLogger(__name__)

SPLIT_SEED = 42
TRAIN_FRACTION = 0.9
FOLD_SEED = 7
REG_GRID = (0.0, 0.001, 0.01, 0.1, 1.0)


def raw_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "bank_risk")


def encoded_loans(spark: SparkSession, tables_dir: str, swap_married_education: bool = False) -> DataFrame:
    return ops.encode_complete(raw_loans(spark, tables_dir), swap_married_education)


def train_test(encoded: DataFrame) -> tuple[DataFrame, DataFrame]:
    return ops.split_train_test(encoded, seed=SPLIT_SEED, train_fraction=TRAIN_FRACTION)


def drop_incomplete_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows with no NULL and no NaN anywhere, unchanged."""
    return ops.drop_incomplete(raw_loans(spark, tables_dir))


def encode_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete loans as the eight-column numeric training table."""
    return encoded_loans(spark, tables_dir)


def encode_loans_swapped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The encoding with married and education holding each other's values."""
    return encoded_loans(spark, tables_dir, swap_married_education=True)


def split_loans_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every encoded loan with its side of the keyed 90/10 split."""
    return ops.with_split(encoded_loans(spark, tables_dir), seed=SPLIT_SEED,
                          train_fraction=TRAIN_FRACTION).select("loanID", "outcome", "split")


def loan_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six model features of every encoded loan as plain doubles."""
    return classify.feature_columns(encoded_loans(spark, tables_dir))


def preview_loans(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` encoded loans by loan id, then the other columns in order."""
    return ops.preview(encoded_loans(spark, tables_dir), n=n)


def loan_null_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL and NaN counts per column and for whole rows."""
    return ops.null_report(raw_loans(spark, tables_dir))


def dedupe_loan_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct loan rows with the number of distinct rows sharing each loan id."""
    raw = raw_loans(spark, tables_dir)
    return ops.distinct_rows_with_versions(raw).drop("occurrences")


def validate_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loan rows the encoding would drop or misread, with reasons, as a quarantine table."""
    problems = ops.loan_problems(raw_loans(spark, tables_dir))
    path = f"{new_run_dir(spark, 'loan-quarantine')}/quarantine"
    write_table(problems, path)
    return spark.read.parquet(path)


def _test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_test(encoded_loans(spark, tables_dir))[1]


def loan_risk_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risky and not-risky test loans, for risky meaning outcome 0 and outcome 1."""
    test = _test_rows(spark, tables_dir)
    agg = test.agg(F.count_if(F.col("outcome") == 0).alias("zeros"), F.count_if(F.col("outcome") == 1).alias("ones"))
    cells = [
        F.struct(F.lit(0).alias("risky_label"), F.lit("Risky").alias("category"), F.col("zeros").alias("n")),
        F.struct(F.lit(0).alias("risky_label"), F.lit("Not risky").alias("category"), F.col("ones").alias("n")),
        F.struct(F.lit(1).alias("risky_label"), F.lit("Risky").alias("category"), F.col("ones").alias("n")),
        F.struct(F.lit(1).alias("risky_label"), F.lit("Not risky").alias("category"), F.col("zeros").alias("n")),
    ]
    return agg.select(F.explode(F.array(*cells)).alias("c")).select("c.risky_label", "c.category", "c.n")


def credit_rule_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test accuracy of predicting the outcome by credit history alone."""
    test = _test_rows(spark, tables_dir)
    return classify.accuracy(test.withColumn("prediction", F.col("creditHistory").cast("double")))


@dataclass
class Fitted:
    """A fitted model with the encoded rows it was fitted and scored on."""

    model: PipelineModel
    encoded: DataFrame
    train: DataFrame
    test: DataFrame


def fit_on_training_split(spark: SparkSession, tables_dir: str, model: str = "logistic",
                          swap_married_education: bool = False, **params) -> Fitted:
    """Encode, split and fit.

    Nothing is cached here: the estimators cache their own training instances
    for the iterations and release them afterwards, and scoring re-reads the
    table, which costs one narrow pass.
    """
    enc = encoded_loans(spark, tables_dir, swap_married_education)
    train, test = train_test(enc)
    return Fitted(classify.fit(train, model, **params), enc, train, test)


def fit_logistic_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic weights on the unscaled features, fitted on the training split."""
    fitted = fit_on_training_split(spark, tables_dir, "logistic")
    return classify.coefficients(spark, fitted.model)


def _scored_test(spark: SparkSession, tables_dir: str, model: str, **params) -> DataFrame:
    fitted = fit_on_training_split(spark, tables_dir, model, **params)
    return classify.score(fitted.model, fitted.test)


def score_logistic_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test loans with the logistic model's probability of approval and class."""
    return _scored_test(spark, tables_dir, "logistic").select("loanID", "outcome", "probability", "prediction")


def score_random_forest_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test loans scored by the seeded 20-tree forest."""
    return _scored_test(spark, tables_dir, "random_forest").select("loanID", "outcome", "probability", "prediction")


def score_linear_svm_loans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test loans scored by the ten-iteration hinge-loss classifier."""
    return _scored_test(spark, tables_dir, "linear_svm").select("loanID", "outcome", "margin", "prediction")


def logistic_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the logistic model and the number of test rows."""
    return classify.accuracy(_scored_test(spark, tables_dir, "logistic"))


def logistic_confusion_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """True outcome by predicted class on the test split, zeros included."""
    return classify.confusion_counts(_scored_test(spark, tables_dir, "logistic"))


def risk_counts_by_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test loans the logistic model predicts risky (class 0) and not risky."""
    return classify.risk_counts(_scored_test(spark, tables_dir, "logistic"), risky_label=0, by="prediction")


def score_all_loans_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every complete loan with the logistic model and store the scores.

    The scores table is replaced on every run.
    """
    fitted = fit_on_training_split(spark, tables_dir, "logistic")
    scored = classify.score(fitted.model, fitted.encoded).select("loanID", "probability", "prediction")
    path = f"{new_run_dir(spark, 'loan-scores')}/scores"
    write_table(scored, path, mode="overwrite")
    return spark.read.parquet(path)


def _save_model(spark: SparkSession, model: PipelineModel, name: str) -> str:
    path = f"{new_run_dir(spark, name)}/model"
    model.write().overwrite().save(path)
    return path


def fit_random_forest_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the seeded 20-tree forest; report each tree's size and the saved path.

    The saved pipeline can be reloaded with ``PipelineModel.load`` for later scoring.
    """
    fitted = fit_on_training_split(spark, tables_dir, "random_forest")
    path = _save_model(spark, fitted.model, "random-forest")
    forest = PipelineModel.load(path).stages[-1]
    rows = [(i, t.depth, t.numNodes, float(w), path)
            for i, (t, w) in enumerate(zip(forest.trees, forest.treeWeights))]
    return spark.createDataFrame(rows, "tree int, depth int, nodes int, weight double, model_path string")


def fit_linear_svm_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the capped hinge-loss classifier and report its weights and intercept."""
    fitted = fit_on_training_split(spark, tables_dir, "linear_svm")
    return classify.coefficients(spark, fitted.model)


def compare_model_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hold-out accuracy of the three models and the credit-history rule on one split."""
    enc = encoded_loans(spark, tables_dir)
    train, test = train_test(enc)
    parts = []
    for name in ("logistic", "random_forest", "linear_svm"):
        scored = classify.score(classify.fit(train, name), test)
        parts.append(classify.accuracy(scored).select(F.lit(name).alias("model"), "accuracy"))
    rule = test.withColumn("prediction", F.col("creditHistory").cast("double"))
    parts.append(classify.accuracy(rule).select(F.lit("credit_rule").alias("model"), "accuracy"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    rows = out.collect()  # four scalars, one per model
    return spark.createDataFrame([(r["model"], float(r["accuracy"])) for r in rows], "model string, accuracy double")


def tune_logistic_reg_param(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy of the logistic model per regularisation strength.

    Folds come from a hash of the loan id (seed 7), within the training split.
    """
    enc = encoded_loans(spark, tables_dir)
    train = enc.where(in_training_split("loanID", SPLIT_SEED, TRAIN_FRACTION)) \
        .withColumn("fold", keyed_fold("loanID", FOLD_SEED, 5))
    results = classify.cross_validated_accuracy(train, "fold", list(REG_GRID), folds=5)
    return spark.createDataFrame(results, "reg double, mean_accuracy double")


@dataclass
class Assessment:
    """What one run of the whole loan job produced."""

    scored: DataFrame
    accuracy: float
    counts: DataFrame
    out_dir: str | None


# How each variant of the whole loan job reads "risky", writes and encodes.
VARIANTS = {
    "logistic": {"risky_label": 0, "mode": "overwrite", "swap": False},
    "random_forest": {"risky_label": 1, "mode": "errorifexists", "swap": True},
    "linear_svm": {"risky_label": 1, "mode": "errorifexists", "swap": False},
}


def assess_loans(raw: DataFrame, model: str, risky_label: int, by: str = "outcome",
                 out_dir: str | None = None, mode: str = "errorifexists",
                 swap_married_education: bool = False) -> Assessment:
    """The whole loan job on a raw loan table bound by position.

    Drops incomplete rows, encodes, splits by key, fits ``model`` on the
    training side and scores the test side. Reports accuracy and the two risk
    counts; with ``out_dir`` writes the risky and not-risky IDs (classes taken
    from ``by``, the true label by default) as single header-less CSV files in
    ``risky/`` and ``notRisky/``, and the first cleaned rows in ``preview/``.
    """
    bound = bind_by_position(raw)
    enc = ops.encode_complete(bound, swap_married_education)
    train, test = train_test(enc)
    fitted = classify.fit(train, model)
    risky = F.col(by).cast("int") == F.lit(int(risky_label))
    scored = classify.score(fitted, test).withColumn(
        "category", F.when(risky, F.lit("Risky")).otherwise(F.lit("Not risky")))
    # scored once, then reused by the accuracy, the counts and both exports
    scored = cut_lineage(scored)
    acc = float(classify.accuracy(scored).first()["accuracy"])
    counts = classify.risk_counts(scored, risky_label, by)
    log.info("%s test accuracy: %s", model, acc)
    if out_dir is not None:
        write_ids(scored.where(risky).select("loanID"), f"{out_dir}/risky", mode=mode)
        write_ids(scored.where(~risky).select("loanID"), f"{out_dir}/notRisky", mode=mode)
        write_table(counts, f"{out_dir}/counts", mode=mode)
        write_table(ops.preview(enc), f"{out_dir}/preview", mode=mode)
        scored.sparkSession.createDataFrame([(model, acc)], "model string, accuracy double") \
            .write.mode(mode).json(f"{out_dir}/accuracy")
    return Assessment(scored, acc, counts, out_dir)


def _assess(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    variant = VARIANTS[model]
    raw = read_table(spark, tables_dir, "bank_risk")
    raw.createOrReplaceTempView("bank_risk")
    result = assess_loans(read_catalog_table(spark, "bank_risk"), model, variant["risky_label"],
                          out_dir=new_run_dir(spark, f"assess-{model}"), mode=variant["mode"],
                          swap_married_education=variant["swap"])
    log.info("risk counts: %s", json.dumps([r.asDict() for r in result.counts.collect()]))
    cols = [F.col("loanID").alias("loan_id"), "outcome"]
    if model == "logistic":
        cols.append("probability")
    return result.scored.select(*cols, "prediction", "category")


def assess_loans_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole loan job with logistic regression; risky means outcome 0; exports overwrite."""
    return _assess(spark, tables_dir, "logistic")


def assess_loans_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole loan job with the forest on swapped married/education; risky means outcome 1."""
    return _assess(spark, tables_dir, "random_forest")


def assess_loans_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole loan job with the capped linear SVM; risky means outcome 1."""
    return _assess(spark, tables_dir, "linear_svm")


def write_loan_ids(spark: SparkSession, tables_dir: str, outcome: int, mode: str, path: str | None = None) -> DataFrame:
    """Write the test-split IDs of one class as one header-less CSV file and read them back."""
    test = _test_rows(spark, tables_dir)
    path = path or f"{new_run_dir(spark, f'loan-ids-{outcome}')}/ids"
    write_ids(ops.ids_by_class(test, outcome), path, mode=mode)
    return spark.read.schema("loanID string").option("header", "false").csv(path)


def write_loan_ids_overwrite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Risky (outcome 0) test IDs written twice in overwrite mode, then read back."""
    path = f"{new_run_dir(spark, 'loan-ids-overwrite')}/risky"
    write_loan_ids(spark, tables_dir, 0, "overwrite", path)
    return write_loan_ids(spark, tables_dir, 0, "overwrite", path)


def write_loan_ids_new(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome-1 test IDs written once into a new folder; a second write must fail."""
    path = f"{new_run_dir(spark, 'loan-ids-new')}/notRisky"
    out = write_loan_ids(spark, tables_dir, 1, "errorifexists", path)
    try:
        write_loan_ids(spark, tables_dir, 1, "errorifexists", path)
    except Exception as exc:  # the folder exists, so the writer refuses
        log.info("second write refused as expected: %s", type(exc).__name__)
    else:
        raise RuntimeError(f"a second write into {path} should have failed")
    return out


def approx_income_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate income quartiles and 99th percentile per loan status as stored.

    Rank error is at most 1/10000 of each group's size, well inside 1%.
    """
    from ledgerline.operators.sketches import grouped_quantiles

    return grouped_quantiles(raw_loans(spark, tables_dir), "applicant_income", "loan_status")


def logistic_roc_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Area under the ROC curve of the logistic model's probabilities on the test split.

    The curve is computed without binning (``numBins=0``): MLlib sorts the
    scores with a range-partitioned sort and accumulates the counts per
    partition, so the area is exact and no step gathers the scores together.
    """
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    fitted = fit_on_training_split(spark, tables_dir, "logistic")
    scored = fitted.model.transform(fitted.test)
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="outcome",
                                              metricName="areaUnderROC", numBins=0)
    auc = evaluator.evaluate(scored)
    rows = scored.count()
    return spark.createDataFrame([(float(auc), int(rows))], "auc double, test_rows long")
