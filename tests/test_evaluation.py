"""Evaluation jobs against reference SQL, and the worked examples of the metrics."""

import os
import random

import pytest
from pyspark.sql import functions as F

from profilelab.operators import evaluation as E
from profilelab.operators import history as H
from profilelab.plans import evaluation as P
from profilelab.plans import evaluation_sql as S

from .oracle import assert_same, duck

CASES = [
    ("predicted_labels", S.PREDICTED_LABELS_SQL),
    ("accuracy_by_run", S.ACCURACY_BY_RUN_SQL),
    ("nll_loss_by_run", S.NLL_LOSS_BY_RUN_SQL),
    ("confusion_matrix", S.CONFUSION_MATRIX_SQL),
    ("precision_recall", S.PRECISION_RECALL_SQL),
    ("f1_scores", S.F1_SCORES_SQL),
    ("evaluation_report", S.EVALUATION_REPORT_SQL),
    ("compare_models", S.COMPARE_MODELS_SQL),
    ("per_class_accuracy_by_model", S.PER_CLASS_ACCURACY_BY_MODEL_SQL),
    ("roc_auc", S.ROC_AUC_SQL),
    ("training_history", S.TRAINING_HISTORY_SQL),
    ("early_stop_epochs", S.EARLY_STOP_EPOCHS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(P, name)(spark, data_dir), duck(data_dir), sql)


def test_worked_example_of_per_class_scores(spark):
    actual = [0, 0, 1, 1, 1, 1, 2, 2, 2, 3]
    predicted = [0, 1, 1, 1, 1, 2, 2, 2, 1, 1]
    rows = spark.createDataFrame([(1, a, p) for a, p in zip(actual, predicted)], "run_id long, actual int, predicted int")
    per_class = E.precision_recall(E.confusion_matrix(rows))
    got = {r.label: (r.precision, r.recall, r.f1) for r in per_class.collect()}
    assert got[0] == pytest.approx((1.0, 0.5, 2 / 3))
    assert got[1] == pytest.approx((0.5, 0.75, 0.6))
    assert got[3] == (0.0, 0.0, 0.0)
    f1 = E.f1_scores(per_class).collect()[0]
    assert f1.micro_f1 == pytest.approx(0.6)
    assert f1.macro_f1 == pytest.approx(0.48333333, abs=1e-6)
    assert f1.weighted_f1 == pytest.approx(0.57333333, abs=1e-6)
    cm = {(r.actual, r.predicted): r.n for r in E.confusion_matrix(rows).collect()}
    assert len(cm) == 25 and cm[(0, 1)] == 1 and cm[(1, 0)] == 0


def test_early_stop_example(spark):
    accs = [40.0, 55.0, 55.0, 50.0, 70.0]
    hist = spark.createDataFrame(
        [(7, e + 1, 1, 10, 1.0, a) for e, a in enumerate(accs)],
        "run_id long, epoch int, attempt int, n_steps long, mean_loss double, valid_accuracy double",
    )
    r = H.early_stop_epochs(hist).collect()[0]
    assert (r.stop_epoch, r.stopped_early, r.best_epoch, r.best_accuracy, r.epochs_logged) == (4, True, 2, 55.0, 5)


def test_restart_supersedes_earlier_attempt(spark):
    log = spark.createDataFrame(
        [
            (1, 1, 1, 0, 2.0, None), (1, 1, 1, None, None, 50.0),
            (1, 2, 1, 0, 1.0, None), (1, 2, 1, 10, None, None), (1, 2, 1, None, None, 60.0),
            (1, 2, 1, None, None, 60.0),
        ],
        "run_id long, attempt int, epoch int, step int, loss double, valid_accuracy double",
    ).withColumn("logged_at", F.current_timestamp())
    r = H.training_history(log.drop("logged_at")).collect()[0]
    assert (r.attempt, r.n_steps, r.mean_loss, r.valid_accuracy) == (2, 2, 1.0, 60.0)


def test_area_under_the_curve_with_many_ties(spark):
    """Equal scores count half, a class without rows has no area, and a run's scores are spread over several tasks."""
    drawn = random.Random(4)
    data = [(run, drawn.choice((0, 0, 1, 7)), [float(drawn.randrange(5)), float(drawn.randrange(300)), 1.0, 0.0, 0.0]) for run in (1, 2) for _ in range(400)]
    rows = spark.createDataFrame(data, "run_id long, actual int, scores array<double>").repartition(4)
    curves, sizes = E.roc_curves(rows), E.class_sizes(rows)
    found = {(r.run_id, r.label): r for r in E.areas_under_curves(curves, sizes).collect()}
    assert len(found) == 10
    for (run, label), row in found.items():
        of = [(scores[label], actual == label) for r, actual, scores in data if r == run]
        pairs = [(a > b) + (a == b) / 2 for a, is_a in of if is_a for b, is_b in of if not is_b]
        assert (row.n_positive, row.n_negative) == (sum(is_a for _, is_a in of), sum(not is_a for _, is_a in of))
        assert row.auc == (pytest.approx(sum(pairs) / len(pairs)) if pairs else None)
    rates = E.with_rates(curves, sizes).where("run_id = 1 and label = 1").orderBy("score").collect()
    assert rates[0].true_positive_rate == rates[0].false_positive_rate == 1.0
    assert [r.true_positives for r in rates] == sorted((r.true_positives for r in rates), reverse=True)
    assert E.areas_under_curves(E.roc_curves(rows.limit(0)), E.class_sizes(rows.limit(0))).count() == 0
