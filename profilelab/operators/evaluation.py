"""Evaluation of scored predictions: accuracy, log loss, confusion, F1.

Input rows carry ``run_id``, ``actual`` (true class code) and either
``predicted`` or ``scores`` (log-probabilities in class-code order).  All
measures are grouped aggregates per run; per-class tables have at most
``n_classes`` rows per run, so the joins between them are small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from profilelab.functions.scores import argmax_class, score_of
from profilelab.operators.running import running_totals

N_CLASSES = 5


def evaluation_rows(scored: DataFrame) -> DataFrame:
    """Distinct scored rows with an actual class and scores, plus ``predicted``.

    Identical repeated deliveries count once; the de-duplication is a
    hash aggregation, so a heavily repeated row shrinks map-side.
    """
    return (
        scored.dropDuplicates()
        .where(F.col("actual").isNotNull() & F.col("scores").isNotNull())
        .withColumn("predicted", argmax_class(F.col("scores")))
    )


def accuracy_by_run(rows: DataFrame) -> DataFrame:
    correct = (F.col("actual") == F.col("predicted")).cast("long")
    agg = rows.groupBy("run_id").agg(
        F.min("model").alias("model"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(correct).alias("n_correct"),
    )
    return agg.withColumn("accuracy", 100.0 * F.col("n_correct") / F.col("n_rows"))


def nll_by_run(rows: DataFrame) -> DataFrame:
    return rows.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(-score_of(F.col("scores"), F.col("actual"))).alias("nll"),
    )


def confusion_matrix(rows: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Counts per (run, actual, predicted), every pair of the ``n_classes`` codes included."""
    counts = rows.groupBy("run_id", "actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    codes = F.sequence(F.lit(0), F.lit(n_classes - 1))
    grid = (
        rows.select("run_id").distinct()
        .select("run_id", F.explode(codes).alias("actual"))
        .select("run_id", "actual", F.explode(codes).alias("predicted"))
    )
    return grid.join(counts, ["run_id", "actual", "predicted"], "left").select(
        "run_id", "actual", "predicted", F.coalesce("n", F.lit(0)).cast("bigint").alias("n")
    )


def precision_recall(confusion: DataFrame) -> DataFrame:
    """Per run and class: support, predicted count, true positives, precision, recall, F1."""
    support = confusion.groupBy("run_id", F.col("actual").alias("label")).agg(F.sum("n").alias("support"))
    predicted = confusion.groupBy("run_id", F.col("predicted").alias("label")).agg(
        F.sum("n").alias("predicted_count")
    )
    tp = confusion.where(F.col("actual") == F.col("predicted")).select(
        "run_id", F.col("actual").alias("label"), F.col("n").alias("true_positives")
    )
    j = support.join(predicted, ["run_id", "label"]).join(tp, ["run_id", "label"])
    precision = F.when(F.col("predicted_count") > 0, F.col("true_positives") / F.col("predicted_count")).otherwise(0.0)
    recall = F.when(F.col("support") > 0, F.col("true_positives") / F.col("support")).otherwise(0.0)
    out = j.select(
        "run_id",
        F.col("label").cast("int"),
        F.col("support").cast("bigint"),
        F.col("predicted_count").cast("bigint"),
        F.col("true_positives").cast("bigint"),
        precision.alias("precision"),
        recall.alias("recall"),
    )
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def f1_scores(per_class: DataFrame) -> DataFrame:
    """Macro F1 over classes present as actual or predicted, micro F1, support-weighted F1."""
    present = (F.col("support") > 0) | (F.col("predicted_count") > 0)
    return per_class.groupBy("run_id").agg(
        F.avg(F.when(present, F.col("f1"))).alias("macro_f1"),
        (F.sum("true_positives") / F.sum("support")).alias("micro_f1"),
        (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"),
    )


def compare_models(per_run: DataFrame) -> DataFrame:
    """Per model: runs, pooled rows and accuracy, mean run accuracy, best run and rank."""
    best_key = F.struct(-F.col("accuracy"), F.col("run_id"))
    agg = per_run.groupBy("model").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_correct").alias("n_correct"),
        F.avg("accuracy").alias("mean_run_accuracy"),
        F.min_by("run_id", best_key).alias("best_run_id"),
    )
    ranked = ranked_by_accuracy(agg.withColumn("accuracy", 100.0 * F.col("n_correct") / F.col("n_rows")))
    return ranked.select("model", "n_runs", "n_rows", "n_correct", "accuracy", "mean_run_accuracy", "best_run_id", "rank")


def ranked_by_accuracy(models: DataFrame) -> DataFrame:
    """One row per model with its ``rank``, the most accurate first; few enough to be ranked in one task."""
    best_first = Window.orderBy(F.col("accuracy").desc(), F.col("model").asc())
    return models.withColumn("rank", F.row_number().over(best_first).cast("int"))


def _labels(n_classes: int):
    return F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("label")


def per_class_by_model(rows: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Support, correct predictions and recall of every class over all runs of a model."""
    counts = rows.groupBy("run_id", "actual").agg(
        F.min("model").alias("model"), F.count(F.lit(1)).alias("support"),
        F.count_if(F.col("actual") == F.col("predicted")).alias("n_correct"),
    )
    # A run's model is the least of its rows, as in accuracy_by_run; there are few rows per run here.
    counts = counts.withColumn("model", F.min("model").over(Window.partitionBy("run_id")))
    found = counts.groupBy("model", F.col("actual").alias("label")).agg(F.sum("support").alias("support"), F.sum("n_correct").alias("n_correct"))
    grid = counts.select("model").distinct().select("model", _labels(n_classes))
    support, correct = F.coalesce("support", F.lit(0)), F.coalesce("n_correct", F.lit(0))
    return grid.join(found, ["model", "label"], "left").select(
        "model", "label", support.alias("support"), correct.alias("n_correct"),
        F.when(support > 0, correct / support).otherwise(0.0).alias("recall"),
    )


def roc_curves(rows: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """The points of every run's and class's ROC curve, one for each distinct score.

    Rows with at least that score for the class count as found:
    ``true_positives`` of them have the class and ``false_positives`` don't;
    ``positives`` and ``negatives`` have exactly that score.  Rows with equal
    scores are added up before any sorting.
    """
    scores = rows.select("run_id", "actual", F.posexplode("scores").alias("label", "score")).where(
        (F.col("label") < n_classes) & F.col("score").isNotNull())
    is_class = F.col("actual") == F.col("label")
    counts = scores.groupBy("run_id", "label", "score").agg(F.count_if(is_class).alias("positives"), F.count_if(~is_class).alias("negatives"))
    return running_totals(counts, ["run_id", "label"], [F.desc("score")],
                          {"true_positives": ("sum", "positives"), "false_positives": ("sum", "negatives")})


def with_rates(curves: DataFrame, sizes: DataFrame) -> DataFrame:
    """Curve points with their true and false positive rates; null where a class has no positive or no negative rows."""
    return curves.join(sizes, ["run_id", "label"]).select(
        *curves.columns,
        F.when(F.col("n_positive") > 0, F.col("true_positives") / F.col("n_positive")).alias("true_positive_rate"),
        F.when(F.col("n_negative") > 0, F.col("false_positives") / F.col("n_negative")).alias("false_positive_rate"),
    )


def class_sizes(rows: DataFrame, n_classes: int = N_CLASSES) -> DataFrame:
    """Rows of each class and of all others, for every run and class."""
    per_run = rows.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("actual") == c).alias(f"_{c}") for c in range(n_classes)])
    entries = F.array(*[F.struct(F.lit(c).alias("label"), F.col(f"_{c}").alias("n_positive")) for c in range(n_classes)])
    return per_run.select("run_id", "n", F.inline(entries)).select("run_id", "label", "n_positive", (F.col("n") - F.col("n_positive")).alias("n_negative"))


def areas_under_curves(curves: DataFrame, sizes: DataFrame) -> DataFrame:
    """The share of pairs of a positive and a negative row in which the positive one scores higher, equal scores counting half."""
    above = F.col("true_positives") - F.col("positives") / 2
    won = curves.groupBy("run_id", "label").agg(F.sum(F.col("negatives") * above).alias("won"))
    pairs = F.col("n_positive").cast("double") * F.col("n_negative")
    return sizes.join(won, ["run_id", "label"], "left").select("run_id", "label", "n_positive", "n_negative", F.when(pairs > 0, F.col("won") / pairs).alias("auc"))
