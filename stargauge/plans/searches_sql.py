"""DuckDB reference SQL for the hyperparameter search queries."""

_LATEST_ENTRIES = """(
    SELECT *, min(logged_at) OVER (PARTITION BY run_id, trial_no) AS first_logged_at,
           status = 'ok' AND coalesce(isfinite(loss), false) AS finished
    FROM trial_log
    QUALIFY row_number() OVER (PARTITION BY run_id, trial_no ORDER BY logged_at DESC, entry_id DESC) = 1)"""

SIZE_PAIRS = """
WITH sizes AS (
    SELECT n, k * q AS size, (least(n, (k + 0.5) * q) - greatest(q, (k - 0.5) * q)) / (n - q) AS chance
    FROM (SELECT DISTINCT feature_width AS n, n // 10 AS q, unnest(range(1, 21)) AS k
          FROM search_runs WHERE feature_width >= 10))
SELECT n AS feature_width, a.size::INT AS layer_left, b.size::INT AS layer_right,
       a.chance * b.chance AS probability,
       (n + 1) * a.size + (a.size + 1) * b.size + (b.size + 1) * 5 AS n_weights
FROM sizes a JOIN sizes b USING (n) WHERE a.chance > 0 AND b.chance > 0
"""

TRIAL_STATES = f"""
SELECT run_id, trial_no, run_name, layer_left, layer_right, if(isfinite(loss), loss, NULL) AS loss,
       status, logged_at, first_logged_at
FROM {_LATEST_ENTRIES} LEFT JOIN search_runs USING (run_id)
"""

BEST_TRIALS = f"""
SELECT run_id, trial_no, layer_left, layer_right, loss, -loss AS accuracy,
       count(*) OVER (PARTITION BY run_id) AS n_finished
FROM {_LATEST_ENTRIES} WHERE finished
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY loss, trial_no) = 1
"""

RUNNING_BEST_TRIALS = f"""
SELECT run_id, trial_no, loss, best.loss AS best_loss, best.trial_no AS best_trial_no,
       best.trial_no = trial_no AS improved,
       (row_number() OVER (PARTITION BY run_id, best.trial_no ORDER BY trial_no) - 1)::INT
           AS trials_since_best
FROM (
    SELECT *, min({{'loss': loss, 'trial_no': trial_no}})
                  OVER (PARTITION BY run_id ORDER BY trial_no) AS best
    FROM {_LATEST_ENTRIES} WHERE finished)
"""

UNFINISHED_TRIALS = f"""
SELECT run_id, trial_no,
       CASE WHEN status IS NULL THEN 'not_started' WHEN status = 'running' THEN 'interrupted'
            ELSE 'failed' END AS reason,
       layer_left, layer_right
FROM (SELECT run_id, unnest(range(max_evals))::INT AS trial_no FROM search_runs WHERE feature_width >= 10)
LEFT JOIN {_LATEST_ENTRIES} USING (run_id, trial_no)
WHERE finished IS NOT true
"""
