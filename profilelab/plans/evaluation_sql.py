r"""Reference SQL (DuckDB dialect) for the evaluation jobs, over ``scored_photos`` and ``epoch_log``."""

from __future__ import annotations

from profilelab.plans.photos_sql import DROP_PREFIXED_IDS_SQL

_ROWS = r"""
WITH dist AS (SELECT DISTINCT * FROM scored_photos),
rows AS (
  SELECT *, (list_position(scores, list_max(scores)) - 1)::INTEGER AS predicted
  FROM dist WHERE actual IS NOT NULL AND scores IS NOT NULL
),
acc AS (
  SELECT run_id, min(model) AS model, count(*)::BIGINT AS n_rows,
         sum(CASE WHEN actual = predicted THEN 1 ELSE 0 END)::BIGINT AS n_correct,
         100.0 * sum(CASE WHEN actual = predicted THEN 1 ELSE 0 END) / count(*) AS accuracy
  FROM rows GROUP BY run_id
),
nll AS (SELECT run_id, count(*)::BIGINT AS n_rows, avg(-scores[actual + 1]) AS nll FROM rows GROUP BY run_id),
grid AS (
  SELECT r.run_id, a.c AS actual, p.c AS predicted
  FROM (SELECT DISTINCT run_id FROM rows) r, range(5) a(c), range(5) p(c)
),
confusion AS (
  SELECT g.run_id, g.actual::INTEGER AS actual, g.predicted::INTEGER AS predicted,
         count(r.run_id)::BIGINT AS n
  FROM grid g LEFT JOIN rows r ON r.run_id = g.run_id AND r.actual = g.actual AND r.predicted = g.predicted
  GROUP BY ALL
),
pr0 AS (
  SELECT run_id, l.c::INTEGER AS label,
    (SELECT sum(n) FROM confusion c WHERE c.run_id = r.run_id AND c.actual = l.c)::BIGINT AS support,
    (SELECT sum(n) FROM confusion c WHERE c.run_id = r.run_id AND c.predicted = l.c)::BIGINT AS predicted_count,
    (SELECT sum(n) FROM confusion c WHERE c.run_id = r.run_id AND c.actual = l.c AND c.predicted = l.c)::BIGINT
      AS true_positives
  FROM (SELECT DISTINCT run_id FROM rows) r, range(5) l(c)
),
pr1 AS (
  SELECT *, CASE WHEN predicted_count > 0 THEN true_positives / predicted_count ELSE 0.0 END AS precision,
            CASE WHEN support > 0 THEN true_positives / support ELSE 0.0 END AS recall
  FROM pr0
),
pr AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0.0 END AS f1
  FROM pr1
),
f1s AS (
  SELECT run_id, avg(f1) FILTER (WHERE support > 0 OR predicted_count > 0) AS macro_f1,
         sum(true_positives) / sum(support) AS micro_f1, sum(f1 * support) / sum(support) AS weighted_f1
  FROM pr GROUP BY run_id
)
"""

PREDICTED_LABELS_SQL = """
SELECT run_id, photo_id, actual, (list_position(scores, list_max(scores)) - 1)::INTEGER AS predicted,
  ['drink', 'food', 'inside', 'menu', 'outside'][list_position(scores, list_max(scores))] AS predicted_name,
  exp(list_max(scores)) AS probability
FROM (SELECT DISTINCT * FROM scored_photos) WHERE scores IS NOT NULL
"""

ACCURACY_BY_RUN_SQL = _ROWS + "SELECT * FROM acc"

NLL_LOSS_BY_RUN_SQL = _ROWS + "SELECT * FROM nll"

CONFUSION_MATRIX_SQL = _ROWS + "SELECT * FROM confusion"

PRECISION_RECALL_SQL = _ROWS + "SELECT * FROM pr"

F1_SCORES_SQL = _ROWS + "SELECT * FROM f1s"

EVALUATION_REPORT_SQL = _ROWS + """
SELECT a.run_id, a.model, a.n_rows, a.accuracy, n.nll, f.macro_f1, f.micro_f1, f.weighted_f1
FROM acc a JOIN nll n USING (run_id) JOIN f1s f USING (run_id)
"""

COMPARE_MODELS_SQL = _ROWS + """
SELECT model, n_runs, n_rows, n_correct, accuracy, mean_run_accuracy, best_run_id,
       (row_number() OVER (ORDER BY accuracy DESC, model))::INTEGER AS rank
FROM (
  SELECT model, count(*)::BIGINT AS n_runs, sum(n_rows)::BIGINT AS n_rows, sum(n_correct)::BIGINT AS n_correct,
         100.0 * sum(n_correct) / sum(n_rows) AS accuracy, avg(accuracy) AS mean_run_accuracy,
         arg_min(run_id, (-accuracy, run_id)) AS best_run_id
  FROM acc GROUP BY model)
"""

_HISTORY = r"""
WITH dist AS (SELECT DISTINCT * FROM epoch_log),
per_attempt AS (
  SELECT run_id, epoch, attempt,
    count(*) FILTER (WHERE step IS NOT NULL)::BIGINT AS n_steps,
    avg(loss) FILTER (WHERE step IS NOT NULL) AS mean_loss,
    max(valid_accuracy) FILTER (WHERE step IS NULL) AS valid_accuracy
  FROM dist GROUP BY ALL
),
history AS (
  SELECT p.* FROM per_attempt p
  JOIN (SELECT run_id, epoch, max(attempt) AS attempt FROM per_attempt GROUP BY ALL) m USING (run_id, epoch, attempt)
),
listed AS (
  SELECT *, valid_accuracy < lag(valid_accuracy) OVER (PARTITION BY run_id ORDER BY epoch) AS fell
  FROM history WHERE valid_accuracy IS NOT NULL
),
stops AS (
  SELECT run_id, coalesce(min(epoch) FILTER (WHERE fell), max(epoch)) AS stop_epoch,
         min(epoch) FILTER (WHERE fell) IS NOT NULL AS stopped_early
  FROM listed GROUP BY run_id
),
best AS (
  SELECT l.run_id, arg_max(l.epoch, (l.valid_accuracy, -l.epoch)) AS best_epoch, max(l.valid_accuracy) AS best_accuracy
  FROM listed l JOIN stops s USING (run_id) WHERE l.epoch <= s.stop_epoch GROUP BY l.run_id
)
"""

TRAINING_HISTORY_SQL = _HISTORY + "SELECT * FROM history"

EARLY_STOP_EPOCHS_SQL = _HISTORY + """
SELECT s.run_id, (SELECT count(*) FROM history h WHERE h.run_id = s.run_id)::BIGINT AS epochs_logged,
       s.stop_epoch::INTEGER AS stop_epoch, s.stopped_early, b.best_epoch::INTEGER AS best_epoch, b.best_accuracy
FROM stops s JOIN best b USING (run_id)
"""

PER_CLASS_ACCURACY_BY_MODEL_SQL = _ROWS + r"""
SELECT g.model, g.label::INTEGER AS label, count(r.run_id)::BIGINT AS support,
       count_if(r.actual = r.predicted)::BIGINT AS n_correct,
       CASE WHEN count(r.run_id) > 0 THEN count_if(r.actual = r.predicted) / count(r.run_id) ELSE 0.0 END AS recall
FROM (SELECT DISTINCT model, l.c AS label FROM acc, range(5) l(c)) g
LEFT JOIN (SELECT r.run_id, r.actual, r.predicted, a.model FROM rows r JOIN acc a USING (run_id)) r
  ON r.model = g.model AND r.actual = g.label
GROUP BY ALL"""

#: The area follows from the mean ranks of the positive rows, without a curve.
ROC_AUC_SQL = _ROWS + r"""
SELECT run_id, label::INTEGER AS label, n_positive::BIGINT AS n_positive, (n - n_positive)::BIGINT AS n_negative,
       CASE WHEN n_positive > 0 AND n > n_positive
            THEN (ranks - n_positive * (n_positive + 1) / 2) / (n_positive * (n - n_positive)) END AS auc
FROM (
  SELECT run_id, label, count(*) AS n, count_if(actual = label) AS n_positive, sum(mean_rank) FILTER (actual = label) AS ranks
  FROM (
    SELECT *, rank() OVER (PARTITION BY run_id, label ORDER BY score)
              + (count(*) OVER (PARTITION BY run_id, label, score) - 1) / 2 AS mean_rank
    FROM (SELECT run_id, actual, l.c AS label, scores[l.c + 1] AS score FROM rows, range(5) l(c)))
  GROUP BY ALL)"""

SUSPECT_PHOTO_LABELS_SQL = DROP_PREFIXED_IDS_SQL.removesuffix("SELECT * FROM kept") + r""",
names AS (SELECT ['drink', 'food', 'inside', 'menu', 'outside'] AS names),
judged AS (
  SELECT photo_id, count(*)::BIGINT AS n_scored,
         [avg(exp(scores[1])), avg(exp(scores[2])), avg(exp(scores[3])), avg(exp(scores[4])), avg(exp(scores[5]))] AS means
  FROM (SELECT DISTINCT * FROM scored_photos WHERE scores IS NOT NULL) GROUP BY photo_id
),
labelled AS (SELECT photo_id, label, count(*)::BIGINT AS n_records FROM kept, names WHERE list_contains(names, label) GROUP BY ALL)
SELECT photo_id, label, names[list_position(list_transform(means, lambda m: list_max(means) - m <= 1e-9), true)] AS suggested,
       n_records, n_scored, list_max(means) - means[list_position(names, label)] AS margin
FROM labelled JOIN judged USING (photo_id), names
WHERE list_max(means) - means[list_position(names, label)] > 1e-9"""
