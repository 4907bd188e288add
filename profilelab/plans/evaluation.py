"""Evaluation jobs over stored classifier outputs and training logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from profilelab.functions.scores import argmax_class
from profilelab.operators import evaluation as E
from profilelab.operators import history as H
from profilelab.operators.manifest import LABEL_NAMES
from profilelab.operators.suspects import suspect_labels
from profilelab.plans.photos import drop_prefixed_ids
from profilelab.session import cut_lineage, scratch_path
from profilelab.sources.tables import read_table


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.evaluation_rows(read_table(spark, data_dir, "scored_photos"))


def predicted_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted code, name and probability of every distinct scored row."""
    scored = read_table(spark, data_dir, "scored_photos").dropDuplicates().where(F.col("scores").isNotNull())
    pred = argmax_class(F.col("scores"))
    names = F.array(*[F.lit(n) for n in LABEL_NAMES])
    return scored.select(
        "run_id", "photo_id", "actual",
        pred.alias("predicted"),
        F.get(names, pred).alias("predicted_name"),
        F.exp(F.array_max("scores")).alias("probability"),
    )


def accuracy_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy of every scoring run."""
    return E.accuracy_by_run(_rows(spark, data_dir))


def nll_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log-likelihood of the true class per scoring run."""
    return E.nll_by_run(_rows(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 25 (actual, predicted) counts of every scoring run."""
    return E.confusion_matrix(_rows(spark, data_dir))


def precision_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Support, precision, recall and F1 per run and class."""
    return E.precision_recall(E.confusion_matrix(_rows(spark, data_dir)))


def f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Macro, micro and weighted F1 per scoring run."""
    return E.f1_scores(E.precision_recall(E.confusion_matrix(_rows(spark, data_dir))))


def evaluation_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, log loss and F1 summaries of every scoring run (computed, not written)."""
    rows = _rows(spark, data_dir)
    acc = E.accuracy_by_run(rows)
    nll = E.nll_by_run(rows).select("run_id", "nll")
    f1 = E.f1_scores(E.precision_recall(E.confusion_matrix(rows)))
    return acc.join(nll, "run_id").join(f1, "run_id").select(
        "run_id", "model", "n_rows", "accuracy", "nll", "macro_f1", "micro_f1", "weighted_f1"
    )


def write_evaluation(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write the report, confusion matrices and per-class scores of every run under ``out_dir``."""
    rows = _rows(spark, data_dir)
    confusion = E.confusion_matrix(rows)
    confusion.write.mode("overwrite").parquet(f"{out_dir}/confusion_matrix")
    E.precision_recall(confusion).write.mode("overwrite").parquet(f"{out_dir}/per_class")
    evaluation_table(spark, data_dir).write.mode("overwrite").parquet(f"{out_dir}/report")


def evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every scoring run in one job; writes the report, confusion matrices and per-class scores."""
    out_dir = scratch_path(spark, "evaluation")
    write_evaluation(spark, data_dir, out_dir)
    return spark.read.parquet(f"{out_dir}/report")


def compare_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classifier kinds ranked by pooled accuracy over their runs."""
    return E.compare_models(E.accuracy_by_run(_rows(spark, data_dir)))


def per_class_accuracy_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each classifier kind recognises each class, over all its runs."""
    return E.per_class_by_model(_rows(spark, data_dir))


def suspect_photo_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered labels that the scoring runs contradict, to correct them before the next training."""
    return suspect_labels(drop_prefixed_ids(spark, data_dir), read_table(spark, data_dir, "scored_photos"))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of every run and class; the curves' points are written beside it."""
    rows, out_dir = cut_lineage(_rows(spark, data_dir)), scratch_path(spark, "roc-curves")
    sizes = E.class_sizes(rows)
    E.with_rates(E.roc_curves(rows), sizes).write.parquet(out_dir)
    return E.areas_under_curves(spark.read.parquet(out_dir), sizes)


def training_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and epoch: attempt used, steps, mean loss, validation accuracy."""
    return H.training_history(read_table(spark, data_dir, "epoch_log"))


def early_stop_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop epoch, early-stop flag and best epoch of every logged run."""
    return H.early_stop_epochs(training_history(spark, data_dir))
