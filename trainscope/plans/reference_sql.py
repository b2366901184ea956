"""Reference SQL for the jobs in :mod:`trainscope.plans.jobs`, written for DuckDB.

Each constant states one result plainly over the store tables registered as views under
their names (``collections``, ``run_configs``, ``log_files``, ``epoch_logs``,
``benchmark_rows``), with the jobs' default parameters, and without any of the jobs'
distribution tricks: windows over whole tables, ``NOT EXISTS`` for frontiers. The tests
run each one in DuckDB and compare it with the Spark job, row for row.

``STORE_VIEWS`` defines the relations all of them share: valid configs with their keys,
run logs with their header checks, distinct log rows, best rows, latest benchmark lines,
the summary and the history.
"""

from __future__ import annotations

SUMMARY_HEADERS_SQL = (
    "['epoch', 'metrics/mAP50(B)', 'metrics/mAP50-95(B)', 'metrics/precision(B)', 'metrics/recall(B)']"
)
HISTORY_HEADERS_SQL = (
    "['epoch', 'metrics/mAP50(B)', 'metrics/mAP50-95(B)', 'metrics/precision(B)', 'metrics/recall(B)', "
    "'val/box_loss', 'val/cls_loss', 'val/dfl_loss', 'train/box_loss']"
)

STORE_VIEWS = f"""
valid AS (
    SELECT *, experiment_name AS experiment
    FROM run_configs
    WHERE parse_error IS NULL AND experiment_name IS NOT NULL AND experiment_name <> ''
),
keys AS (
    SELECT
        config_id, collection_id, config_path, experiment, early_stop_epochs,
        coalesce(model_size, 'Unknown') AS model_size,
        CAST(CASE model_size WHEN 'n' THEN 0 WHEN 's' THEN 1 WHEN 'm' THEN 2 WHEN 'l' THEN 3
             WHEN 'x' THEN 4 ELSE 99 END AS INTEGER) AS size_order,
        upper(left(coalesce(model_version, 'Unknown'), 1))
            || lower(substr(coalesce(model_version, 'Unknown'), 2)) AS version,
        CASE WHEN coalesce(pretrained, false) THEN 'Pretr.' ELSE 'Scratch' END
            || CASE WHEN freeze_layers IS NOT NULL AND freeze_layers <> ''
                    THEN ' ' || freeze_layers ELSE '' END AS variant,
        CASE WHEN coalesce(rect_mode, false) THEN 'rect' END AS rect,
        nullif(string_split(string_split(experiment, 'rect')[2], '_')[2], '') AS piece,
        replace(replace(replace(replace(replace(replace(experiment,
            '_', ' '), 'pretrained', 'pret.'), 'backbone', 'back.'),
            'rectFalse', ''), 'rectTrue', 'rect'), '  ', ' ') AS label
    FROM valid
),
config_keys AS (
    SELECT *, replace(piece, 'size', 'sz') AS descriptor,
           concat_ws(' ', version, variant, rect, replace(piece, 'size', 'sz')) AS series
    FROM keys
),
files AS (
    SELECT
        f.file_id, f.collection_id, f.path, f.read_error, f.header,
        list_transform(f.header, lambda h: regexp_replace(h, '^\\s+|\\s+$', '', 'g')) AS th,
        CASE WHEN starts_with(f.path, c.train_dir || '/') AND ends_with(f.path, '/results.csv')
             THEN substring(f.path, length(c.train_dir) + 2, length(f.path) - length(c.train_dir) - 13)
        END AS nm
    FROM log_files f JOIN collections c USING (collection_id)
),
file_runs AS (
    SELECT file_id, collection_id, path, read_error, th,
           CASE WHEN nm IS NOT NULL AND nm <> '' AND strpos(nm, '/') = 0 THEN nm END AS experiment
    FROM files
),
runs AS (
    SELECT *,
           read_error IS NULL AND list_has_all(th, {SUMMARY_HEADERS_SQL}) AS summary_ok,
           read_error IS NULL AND list_has_all(th, {HISTORY_HEADERS_SQL}) AS history_ok
    FROM file_runs WHERE experiment IS NOT NULL
),
log_rows AS (
    SELECT DISTINCT
        log_row_id, file_id, row_idx, epoch,
        CASE WHEN NOT isnan(map50) THEN map50 END AS map50,
        CASE WHEN NOT isnan(map50_95) THEN map50_95 END AS map50_95,
        CASE WHEN NOT isnan(precision) THEN precision END AS precision,
        CASE WHEN NOT isnan(recall) THEN recall END AS recall,
        CASE WHEN NOT isnan(val_box_loss) THEN val_box_loss END AS val_box_loss,
        CASE WHEN NOT isnan(val_cls_loss) THEN val_cls_loss END AS val_cls_loss,
        CASE WHEN NOT isnan(val_dfl_loss) THEN val_dfl_loss END AS val_dfl_loss,
        CASE WHEN NOT isnan(train_box_loss) THEN train_box_loss END AS train_box_loss
    FROM epoch_logs
),
best AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY map50_95 DESC, row_idx) AS rn
        FROM log_rows WHERE map50_95 IS NOT NULL
    ) WHERE rn = 1
),
bench AS (
    SELECT bench_row_id, collection_id, row_idx, model, format,
           CASE WHEN NOT isnan(size_mb) THEN size_mb END AS size_mb,
           CASE WHEN NOT isnan(latency_ms) THEN latency_ms END AS latency_ms,
           CASE WHEN NOT isnan(fps) THEN fps END AS fps
    FROM benchmark_rows WHERE model IS NOT NULL
),
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY collection_id, model ORDER BY row_idx DESC, bench_row_id DESC) AS rn
        FROM bench
    ) WHERE rn = 1
),
pairs AS (
    SELECT k.*, r.file_id, r.path, r.read_error, r.th, r.summary_ok, r.history_ok
    FROM config_keys k JOIN runs r USING (collection_id, experiment)
),
summary_runs AS (
    SELECT
        p.collection_id, p.config_id, p.experiment, p.series, p.model_size, p.size_order,
        l.latency_ms, l.fps, l.size_mb,
        CASE WHEN l.model IS NULL THEN 'N/A' ELSE l.format END AS format,
        CAST(0.0 AS DOUBLE) AS latency_std,
        b.map50, b.map50_95, b.precision, b.recall, b.epoch,
        l.model IS NOT NULL AS matched, p.descriptor, p.file_id, p.early_stop_epochs
    FROM pairs p
    JOIN best b ON b.file_id = p.file_id AND p.summary_ok
    LEFT JOIN latest l ON l.collection_id = p.collection_id AND l.model = p.experiment
),
summary AS (
    SELECT collection_id, config_id, experiment, series, model_size, size_order, latency_ms, fps,
           size_mb, format, latency_std, map50, map50_95, precision, recall, epoch
    FROM summary_runs
),
history AS (
    SELECT
        p.collection_id, p.config_id, x.row_idx, p.experiment, p.label, x.epoch,
        x.map50, x.map50_95, x.precision, x.recall,
        CASE WHEN x.map50 IS NOT NULL THEN greatest(1 - x.map50, 1e-6) END AS error_map50,
        CASE WHEN x.map50_95 IS NOT NULL THEN greatest(1 - x.map50_95, 1e-6) END AS error_map50_95,
        CASE WHEN x.precision IS NOT NULL THEN greatest(1 - x.precision, 1e-6) END AS error_precision,
        CASE WHEN x.recall IS NOT NULL THEN greatest(1 - x.recall, 1e-6) END AS error_recall,
        x.val_box_loss, x.val_cls_loss, x.val_dfl_loss, x.train_box_loss
    FROM pairs p JOIN log_rows x ON x.file_id = p.file_id AND p.history_ok
),
peaks AS (
    SELECT config_id, experiment, max(map50_95) AS peak FROM history GROUP BY config_id, experiment
),
series_peaks AS (
    SELECT series, max(map50_95) AS peak FROM summary GROUP BY series
),
series_ranks AS (
    SELECT series, peak, row_number() OVER (ORDER BY peak DESC NULLS LAST, series) AS rank
    FROM series_peaks
),
curves AS (
    SELECT config_id, experiment, label, row_idx, epoch, v.view, v.metric,
        CASE v.metric
            WHEN 'map50' THEN map50 WHEN 'map50_95' THEN map50_95
            WHEN 'precision' THEN precision WHEN 'recall' THEN recall
            WHEN 'val_box_loss' THEN val_box_loss WHEN 'val_cls_loss' THEN val_cls_loss
            WHEN 'val_dfl_loss' THEN val_dfl_loss WHEN 'train_box_loss' THEN train_box_loss
            WHEN 'error_map50' THEN error_map50 WHEN 'error_map50_95' THEN error_map50_95
            WHEN 'error_precision' THEN error_precision WHEN 'error_recall' THEN error_recall
        END AS value
    FROM history CROSS JOIN (VALUES
        ('linear', 'map50'), ('linear', 'map50_95'), ('linear', 'precision'), ('linear', 'recall'),
        ('log_loss', 'val_box_loss'), ('log_loss', 'val_cls_loss'), ('log_loss', 'val_dfl_loss'),
        ('log_loss', 'train_box_loss'),
        ('log_error', 'error_map50'), ('log_error', 'error_map50_95'),
        ('log_error', 'error_precision'), ('log_error', 'error_recall')
    ) AS v(view, metric)
),
long_curves AS (
    SELECT *, CASE WHEN view <> 'linear' AND value > 0 THEN log10(value) END AS log10_value
    FROM curves
)
"""


def _with(body: str) -> str:
    return f"WITH {STORE_VIEWS.strip()}\n{body.strip()}\n"


BEST_CHECKPOINT = _with("""
SELECT r.file_id, r.collection_id, r.experiment, b.row_idx, b.epoch,
       b.map50, b.map50_95, b.precision, b.recall
FROM runs r JOIN best b USING (file_id)
WHERE r.summary_ok
""")

BEST_EPOCH_BY_METRIC = _with("""
SELECT file_id, collection_id, experiment, metric, row_idx, epoch, value FROM (
    SELECT r.file_id, r.collection_id, r.experiment, m.metric, x.row_idx, x.epoch,
           CASE m.metric WHEN 'map50' THEN x.map50 WHEN 'map50_95' THEN x.map50_95
                         WHEN 'precision' THEN x.precision ELSE x.recall END AS value,
           row_number() OVER (
               PARTITION BY r.file_id, m.metric
               ORDER BY CASE m.metric WHEN 'map50' THEN x.map50 WHEN 'map50_95' THEN x.map50_95
                                      WHEN 'precision' THEN x.precision ELSE x.recall END DESC,
                        x.row_idx) AS rn
    FROM runs r
    JOIN log_rows x ON x.file_id = r.file_id
    CROSS JOIN (VALUES ('map50'), ('map50_95'), ('precision'), ('recall')) AS m(metric)
    WHERE r.summary_ok
) WHERE rn = 1 AND value IS NOT NULL
""")

PEAK_BY_EXPERIMENT = _with("SELECT config_id, experiment, peak FROM peaks")

LATEST_BENCHMARK = _with("""
SELECT collection_id, model, bench_row_id, row_idx, format, size_mb, latency_ms, fps FROM latest
""")

PEAK_BY_SERIES = _with("""
SELECT series, max(map50_95) AS peak, count(*) AS n_runs,
       arg_min(experiment, (-map50_95, experiment, config_id)) AS best_experiment
FROM summary GROUP BY series
""")

DISTINCT_SERIES = _with("""
SELECT DISTINCT 'series' AS kind, CAST(NULL AS BIGINT) AS collection_id, series AS value FROM summary
UNION ALL
SELECT DISTINCT 'experiment', collection_id, experiment FROM summary
""")

COLLECTION_COUNTS = _with("""
SELECT c.collection_id,
    (SELECT count(*) FROM run_configs x WHERE x.collection_id = c.collection_id) AS n_config_files,
    (SELECT count(*) FROM valid x WHERE x.collection_id = c.collection_id) AS n_valid_configs,
    (SELECT count(*) FROM runs x WHERE x.collection_id = c.collection_id) AS n_log_files,
    (SELECT count(*) FROM summary x WHERE x.collection_id = c.collection_id) AS n_summary_runs,
    (SELECT count(DISTINCT series) FROM summary x WHERE x.collection_id = c.collection_id) AS n_series,
    (SELECT count(DISTINCT label) FROM history x WHERE x.collection_id = c.collection_id) AS n_labels
FROM collections c
""")

LABEL_BY_EXPERIMENT = _with("""
SELECT collection_id, experiment, min(label) AS label FROM history GROUP BY collection_id, experiment
""")

LABEL_COLLISIONS = _with("""
SELECT label, list(DISTINCT experiment ORDER BY experiment) AS experiments,
       CAST(count(DISTINCT experiment) AS BIGINT) AS n_experiments
FROM (SELECT DISTINCT collection_id, experiment, label FROM history)
GROUP BY label HAVING count(DISTINCT experiment) >= 2
""")

SERIES_MEMBERS = _with("""
SELECT series,
       list(experiment ORDER BY size_order, experiment, config_id) AS experiments,
       list(model_size ORDER BY size_order, experiment, config_id) AS sizes
FROM summary GROUP BY series
""")

_TOP_EXPERIMENTS = """
top_runs AS (
    SELECT config_id, experiment, peak,
           row_number() OVER (ORDER BY peak DESC NULLS LAST, experiment, config_id) AS rank
    FROM peaks
)
"""

TOP_EXPERIMENTS = _with(f""", {_TOP_EXPERIMENTS.strip()}
SELECT config_id, experiment, peak, rank FROM top_runs WHERE rank <= 10
""")

TOP_EXPERIMENT_EPOCHS = _with(f""", {_TOP_EXPERIMENTS.strip()}
SELECT h.config_id, h.row_idx, h.experiment, h.label, h.epoch, h.map50, h.map50_95,
       h.precision, h.recall
FROM history h JOIN top_runs t ON t.config_id = h.config_id AND t.rank <= 10
""")

JOIN_CONFIG_LOGS = _with("""
SELECT p.config_id, p.file_id, p.experiment,
       (SELECT count(*) FROM log_rows x WHERE x.file_id = p.file_id) AS n_log_rows,
       p.read_error IS NULL AS readable
FROM pairs p
""")

_SIZE_PROGRESSION = """
progression AS (
    SELECT *, row_number() OVER (
        PARTITION BY series ORDER BY size_order, experiment, config_id) AS size_position
    FROM summary
)
"""

SIZE_PROGRESSION = _with(f""", {_SIZE_PROGRESSION.strip()}
SELECT series, config_id, experiment, model_size, size_order, size_position FROM progression
""")

SERIES_SIZE_SCALING = _with(f""", {_SIZE_PROGRESSION.strip()}
SELECT series, config_id, size_position,
       lag(experiment) OVER w AS prev_experiment,
       map50_95 - lag(map50_95) OVER w AS delta_map50_95,
       latency_ms - lag(latency_ms) OVER w AS delta_latency_ms
FROM progression
WINDOW w AS (PARTITION BY series ORDER BY size_position)
""")

FORMAT_COMPARISON = _with("""
SELECT collection_id, model, format,
       arg_max_null(latency_ms, (row_idx, bench_row_id)) AS latency_ms,
       arg_max_null(fps, (row_idx, bench_row_id)) AS fps,
       arg_max_null(size_mb, (row_idx, bench_row_id)) AS size_mb,
       count(*) AS n_rows
FROM bench WHERE format IS NOT NULL
GROUP BY collection_id, model, format
""")

EPOCHS_TO_BEST = _with("""
SELECT s.config_id, s.experiment, s.epoch AS best_epoch,
       (SELECT max(epoch) FROM log_rows x WHERE x.file_id = s.file_id) AS last_epoch,
       (SELECT count(*) FROM log_rows x WHERE x.file_id = s.file_id) AS n_log_rows,
       (SELECT max(epoch) FROM log_rows x WHERE x.file_id = s.file_id) - s.epoch AS epochs_after_best,
       s.early_stop_epochs
FROM summary_runs s
""")


def _frontier(cost: str, better: str, metric: str = "map50_95") -> str:
    """Brute-force frontier: the rows that no row dominates."""
    return f"""
points_{cost} AS (
    SELECT config_id, experiment, series, {cost} AS cost, {metric} AS metric_value
    FROM summary WHERE {cost} IS NOT NULL AND {metric} IS NOT NULL
),
frontier_{cost} AS (
    SELECT * FROM points_{cost} a WHERE NOT EXISTS (
        SELECT 1 FROM points_{cost} b
        WHERE b.cost {better}= a.cost AND b.metric_value >= a.metric_value
          AND (b.cost {better} a.cost OR b.metric_value > a.metric_value)
    )
)
"""


PARETO_FRONTIER_LATENCY = _with(f""", {_frontier("latency_ms", "<").strip()}
SELECT config_id, experiment, series, cost, metric_value FROM frontier_latency_ms
""")

PARETO_FRONTIER_FPS = _with(f""", {_frontier("fps", ">").strip()}
SELECT config_id, experiment, series, cost, metric_value FROM frontier_fps
""")

FRONTIER_ANY_COST = _with(f""", {_frontier("latency_ms", "<").strip()}, {_frontier("fps", ">").strip()}
SELECT coalesce(l.config_id, f.config_id) AS config_id,
       coalesce(l.experiment, f.experiment) AS experiment,
       l.config_id IS NOT NULL AS on_latency,
       f.config_id IS NOT NULL AS on_fps
FROM frontier_latency_ms l FULL OUTER JOIN frontier_fps f USING (config_id)
""")

SERIES_FRONTIER_SHARE = _with(f""", {_frontier("latency_ms", "<").strip()}
SELECT s.series, count(*) AS n_runs, count(f.config_id) AS n_on_frontier, r.rank
FROM summary s
LEFT JOIN (SELECT config_id FROM frontier_latency_ms) f USING (config_id)
JOIN series_ranks r USING (series)
GROUP BY s.series, r.rank
""")

# A run's frontier layer is the length of the longest chain of runs, each dominating the
# next, that ends at it: peeling frontiers removes a run right after its deepest
# dominator. The recursion keeps one row per (run, chain length) found.
PARETO_LAYERS = "WITH RECURSIVE " + _with("""
, points AS (
    SELECT config_id, experiment, latency_ms AS cost, map50_95 AS metric_value
    FROM summary WHERE latency_ms IS NOT NULL AND map50_95 IS NOT NULL
),
depth(config_id, d) AS (
    SELECT config_id, 1 FROM points
    UNION
    SELECT p.config_id, c.d + 1
    FROM depth c
    JOIN points q ON q.config_id = c.config_id
    JOIN points p ON q.cost <= p.cost AND q.metric_value >= p.metric_value
                 AND (q.cost < p.cost OR q.metric_value > p.metric_value)
)
SELECT config_id, experiment, cost, metric_value, CAST(max(d) AS BIGINT) AS layer
FROM points JOIN depth USING (config_id)
GROUP BY config_id, experiment, cost, metric_value
""")[len("WITH "):]

COLLECTION_LEADERBOARD = _with("""
SELECT collection_id, config_id, experiment, series, map50_95, epoch, latency_ms FROM (
    SELECT *, row_number() OVER (
        PARTITION BY collection_id ORDER BY map50_95 DESC, experiment, config_id) AS rn
    FROM summary
) WHERE rn = 1
""")

BENCHMARK_GHOSTS = _with("""
SELECT collection_id, model, count(*) AS n_rows
FROM bench b
WHERE NOT EXISTS (
    SELECT 1 FROM valid v WHERE v.collection_id = b.collection_id AND v.experiment = b.model)
GROUP BY collection_id, model
""")

NEAR_MISS_BENCHMARK_NAMES = _with("""
SELECT DISTINCT b.collection_id, b.model, v.experiment
FROM bench b JOIN valid v
  ON v.collection_id = b.collection_id
 AND lower(regexp_replace(b.model, '^\\s+|\\s+$', '', 'g'))
   = lower(regexp_replace(v.experiment, '^\\s+|\\s+$', '', 'g'))
WHERE b.model <> v.experiment
""")

EXPERIMENT_SUMMARY = _with("SELECT * FROM summary")

TRAINING_HISTORY = _with("SELECT * FROM history")

TRAINING_CURVES = _with("""
SELECT config_id, experiment, label, row_idx, epoch, view, metric, value, log10_value
FROM long_curves
""")

COST_TRADEOFF = _with("""
SELECT series, experiment, config_id, model_size, size_order, format,
       c.cost_axis, CASE c.cost_axis WHEN 'latency_ms' THEN latency_ms ELSE fps END AS cost,
       m.metric,
       CASE m.metric WHEN 'map50' THEN map50 WHEN 'map50_95' THEN map50_95
                     WHEN 'precision' THEN precision ELSE recall END AS value
FROM summary
CROSS JOIN (VALUES ('latency_ms'), ('fps')) AS c(cost_axis)
CROSS JOIN (VALUES ('map50'), ('map50_95'), ('precision'), ('recall')) AS m(metric)
""")

PRECISION_RECALL = _with("""
SELECT series, experiment, config_id, model_size, size_order, recall, precision, map50,
       latency_ms, size_mb, fps, format,
       row_number() OVER (PARTITION BY series ORDER BY size_order, experiment, config_id) AS point_order,
       dense_rank() OVER (ORDER BY series) AS series_order
FROM summary
""")

INGEST_DIAGNOSTICS = _with("""
SELECT 'bad_config' AS reason, collection_id, config_id, experiment_name AS experiment,
       config_path AS path
FROM run_configs WHERE parse_error IS NOT NULL
UNION ALL
SELECT 'missing_name', collection_id, config_id, experiment_name, config_path
FROM run_configs
WHERE parse_error IS NULL AND (experiment_name IS NULL OR experiment_name = '')
UNION ALL
SELECT 'duplicate_name', collection_id, config_id, experiment, config_path
FROM valid v
WHERE (SELECT count(*) FROM valid w
       WHERE w.collection_id = v.collection_id AND w.experiment = v.experiment) >= 2
UNION ALL
SELECT 'unknown_size', collection_id, config_id, experiment, config_path
FROM valid WHERE model_size IS NULL OR model_size = 'Unknown'
UNION ALL
SELECT 'missing_log', collection_id, config_id, experiment, config_path
FROM valid v
WHERE NOT EXISTS (
    SELECT 1 FROM runs r WHERE r.collection_id = v.collection_id AND r.experiment = v.experiment)
UNION ALL
SELECT 'bad_log', collection_id, config_id, experiment, path FROM pairs WHERE read_error IS NOT NULL
UNION ALL
SELECT 'missing_columns', collection_id, config_id, experiment, path
FROM pairs WHERE read_error IS NULL AND NOT summary_ok
UNION ALL
SELECT 'no_best_epoch', collection_id, config_id, experiment, path
FROM pairs p WHERE summary_ok AND NOT EXISTS (SELECT 1 FROM best b WHERE b.file_id = p.file_id)
UNION ALL
SELECT 'no_descriptor', collection_id, config_id, experiment, NULL
FROM summary_runs WHERE descriptor IS NULL
UNION ALL
SELECT 'missing_latency', collection_id, config_id, experiment, NULL
FROM summary_runs WHERE NOT matched
UNION ALL
SELECT 'bad_benchmark_file', collection_id, NULL, NULL, NULL
FROM collections WHERE benchmark_csv IS NULL
""")

TOP_SERIES_SUMMARY = _with("""
SELECT s.*, r.rank AS series_rank
FROM summary s JOIN series_ranks r USING (series)
WHERE r.rank <= 10
""")

INGEST_CONFIGS = _with("""
SELECT config_id, collection_id, experiment,
       coalesce(model_version, 'Unknown') AS model_version,
       coalesce(model_size, 'Unknown') AS model_size,
       coalesce(pretrained, false) AS pretrained,
       nullif(freeze_layers, '') AS freeze_layers,
       coalesce(rect_mode, false) AS rect_mode
FROM valid
""")

INGEST_EPOCH_LOGS = _with("""
SELECT x.log_row_id, x.file_id, r.collection_id, r.experiment, x.row_idx, x.epoch,
       x.map50, x.map50_95, x.precision, x.recall,
       x.val_box_loss, x.val_cls_loss, x.val_dfl_loss, x.train_box_loss
FROM log_rows x JOIN runs r ON r.file_id = x.file_id AND r.read_error IS NULL
""")

INGEST_BENCHMARKS = _with("""
SELECT bench_row_id, collection_id, row_idx, model AS experiment, format, size_mb, latency_ms, fps
FROM bench
""")

RUN_CATALOG = _with("""
SELECT collection_id, experiment,
       (SELECT count(*) FROM valid v
        WHERE v.collection_id = n.collection_id AND v.experiment = n.experiment) AS n_configs,
       EXISTS (SELECT 1 FROM runs r
               WHERE r.collection_id = n.collection_id AND r.experiment = n.experiment) AS has_log,
       (SELECT count(*) FROM bench b
        WHERE b.collection_id = n.collection_id AND b.model = n.experiment) AS n_benchmark_rows
FROM (
    SELECT collection_id, experiment FROM valid
    UNION SELECT collection_id, experiment FROM runs
    UNION SELECT collection_id, model FROM bench
) n
""")

REPEATED_LOG_ROWS = """
SELECT file_id, count(*) AS n_rows, count(DISTINCT log_row_id) AS n_distinct,
       count(*) - count(DISTINCT log_row_id) AS n_repeated
FROM epoch_logs GROUP BY file_id
"""

REPEATED_EPOCHS = _with("""
SELECT file_id, epoch, count(*) AS n_rows, min(row_idx) AS first_row_idx, max(row_idx) AS last_row_idx
FROM log_rows WHERE epoch IS NOT NULL
GROUP BY file_id, epoch HAVING count(*) >= 2
""")

MISSING_LOGS = _with("""
SELECT config_id, collection_id, experiment, config_path
FROM valid v
WHERE NOT EXISTS (
    SELECT 1 FROM runs r WHERE r.collection_id = v.collection_id AND r.experiment = v.experiment)
""")

MISSING_LATENCY = _with("""
SELECT config_id, collection_id, experiment FROM summary s
WHERE NOT EXISTS (
    SELECT 1 FROM bench b WHERE b.collection_id = s.collection_id AND b.model = s.experiment)
""")

ORPHAN_LOGS = _with("""
SELECT file_id, collection_id, experiment, path FROM runs r
WHERE NOT EXISTS (
    SELECT 1 FROM valid v WHERE v.collection_id = r.collection_id AND v.experiment = r.experiment)
""")

DUPLICATE_NAMES = _with("""
SELECT collection_id, experiment, list(config_id ORDER BY config_id) AS config_ids,
       count(*) AS n_configs
FROM valid GROUP BY collection_id, experiment HAVING count(*) >= 2
""")

UNKNOWN_SIZES = _with("""
SELECT config_id, experiment, model_size,
       model_size IS NULL OR model_size = 'Unknown' AS warned
FROM valid
WHERE model_size IS NULL OR model_size NOT IN ('n', 's', 'm', 'l', 'x')
""")

NO_DESCRIPTOR_RUNS = _with("""
SELECT config_id, experiment, series FROM summary_runs WHERE descriptor IS NULL
""")

MISSING_COLUMNS = _with(f"""
SELECT file_id, path,
       list_filter({HISTORY_HEADERS_SQL}, lambda h: NOT list_contains(th, h)) AS missing,
       list_has_all(th, {SUMMARY_HEADERS_SQL}) AS in_summary
FROM runs
WHERE read_error IS NULL AND NOT list_has_all(th, {HISTORY_HEADERS_SQL})
""")

BAD_LOGS = """
SELECT file_id, collection_id, path, read_error FROM log_files WHERE read_error IS NOT NULL
"""

NO_BEST_EPOCH = _with("""
SELECT file_id, path, (SELECT count(*) FROM log_rows x WHERE x.file_id = r.file_id) AS n_rows
FROM runs r
WHERE summary_ok AND NOT EXISTS (SELECT 1 FROM best b WHERE b.file_id = r.file_id)
""")

BAD_CONFIGS = """
SELECT config_id, config_path,
       CASE WHEN parse_error IS NOT NULL THEN 'bad_config' ELSE 'missing_name' END AS reason,
       parse_error
FROM run_configs
WHERE parse_error IS NOT NULL OR experiment_name IS NULL OR experiment_name = ''
"""

SERIES_NAMES = _with("""
SELECT config_id, experiment, version, variant, descriptor, series FROM config_keys
""")

EXPERIMENT_LABELS = _with("SELECT config_id, experiment, label FROM config_keys")

SIZE_ORDER = _with("SELECT config_id, model_size, size_order FROM config_keys")

ERROR_CURVES = _with("""
SELECT config_id, row_idx, epoch, error_map50, error_map50_95, error_precision, error_recall
FROM history
""")

LOG_SCALE_CURVES = _with("""
SELECT config_id, row_idx, metric, value, log10_value FROM long_curves WHERE view <> 'linear'
""")

EXPERIMENT_FROM_PATH = _with("""
SELECT file_id, collection_id, experiment, experiment IS NOT NULL AS is_run_log FROM file_runs
""")

CANONICAL_HEADERS = """
WITH cells AS (
    SELECT file_id, CAST(p AS INTEGER) AS position, header[p] AS raw,
           regexp_replace(header[p], '^[ \\t]+|[ \\t]+$', '', 'g') AS trimmed,
           list_transform(header, lambda h: regexp_replace(h, '^[ \\t]+|[ \\t]+$', '', 'g')) AS all_trimmed
    FROM log_files, range(1, len(header) + 1) AS t(p)
)
SELECT file_id, position, raw, trimmed,
       CASE WHEN list_position(all_trimmed, trimmed) = position THEN
           CASE trimmed
               WHEN 'epoch' THEN 'epoch'
               WHEN 'metrics/mAP50(B)' THEN 'map50'
               WHEN 'metrics/mAP50-95(B)' THEN 'map50_95'
               WHEN 'metrics/precision(B)' THEN 'precision'
               WHEN 'metrics/recall(B)' THEN 'recall'
               WHEN 'val/box_loss' THEN 'val_box_loss'
               WHEN 'val/cls_loss' THEN 'val_cls_loss'
               WHEN 'val/dfl_loss' THEN 'val_dfl_loss'
               WHEN 'train/box_loss' THEN 'train_box_loss'
           END
       END AS canonical
FROM cells
"""

CONFIG_DEFAULTS = _with("""
SELECT config_id,
       coalesce(model_version, 'Unknown') AS model_version,
       coalesce(model_size, 'Unknown') AS model_size,
       coalesce(pretrained, false) AS pretrained,
       nullif(freeze_layers, '') AS freeze_layers,
       coalesce(rect_mode, false) AS rect_mode,
       list_filter([
           CASE WHEN model_version IS NULL THEN 'model_version' END,
           CASE WHEN model_size IS NULL THEN 'model_size' END,
           CASE WHEN pretrained IS NULL THEN 'pretrained' END,
           CASE WHEN freeze_layers IS NULL THEN 'freeze_layers' END,
           CASE WHEN rect_mode IS NULL THEN 'rect_mode' END
       ], lambda x: x IS NOT NULL) AS defaulted
FROM valid
""")

BENCHMARK_DEFAULTS = _with("""
SELECT config_id, matched, format, latency_ms, fps, size_mb FROM summary_runs
""")

SLICE_SERIES = _with("""
SELECT config_id, experiment, series, model_size, map50_95, latency_ms
FROM summary WHERE series = (SELECT series FROM series_ranks WHERE rank = 1)
""")

SERIES_RANK = _with("SELECT series, peak, rank FROM series_ranks")

LEADERBOARD = _with("""
SELECT config_id, experiment, series, model_size, map50_95, latency_ms, format,
       row_number() OVER (ORDER BY map50_95 DESC NULLS LAST, experiment, config_id) AS position
FROM summary
""")

TOP_SERIES = _with("SELECT series, peak, rank FROM series_ranks WHERE rank <= 10")

EPOCH_ORDER = _with("""
SELECT config_id, row_idx, epoch,
       row_number() OVER (PARTITION BY config_id ORDER BY epoch NULLS LAST, row_idx) AS point_order
FROM history
""")

SORTED_LABELS = _with("""
SELECT label, row_number() OVER (ORDER BY label) AS position, n_experiments
FROM (SELECT label, count(DISTINCT experiment) AS n_experiments FROM history GROUP BY label)
""")

RUN_STATUS = _with("""
SELECT config_id, experiment,
       CASE WHEN file_id IS NULL THEN 'no_log' WHEN read_error IS NOT NULL THEN 'unreadable'
            WHEN last_epoch >= epochs THEN 'finished'
            WHEN last_epoch - best_epoch >= early_stop_epochs THEN 'stopped_early' ELSE 'unfinished' END AS status,
       epochs, last_epoch, last_epoch - best_epoch AS epochs_past_best, last_logged_at
FROM (
    SELECT v.config_id, v.experiment, v.epochs, v.early_stop_epochs, r.file_id, r.read_error,
           (SELECT max(epoch) FROM epoch_logs e WHERE e.file_id = r.file_id) AS last_epoch,
           (SELECT max(logged_at) FROM epoch_logs e WHERE e.file_id = r.file_id) AS last_logged_at,
           (SELECT epoch FROM best b WHERE b.file_id = r.file_id AND r.summary_ok) AS best_epoch
    FROM valid v LEFT JOIN runs r USING (collection_id, experiment)
)
""")

PROGRESS_SINCE = _with("""
SELECT n.config_id, n.experiment, n.series,
       CASE WHEN b.config_id IS NULL THEN 'new' WHEN n.map50_95 > b.map50_95 THEN 'improved'
            ELSE 'unchanged' END AS status,
       b.map50_95 AS prev_map50_95, n.map50_95, n.map50_95 - b.map50_95 AS gain,
       b.position AS prev_position, n.position
FROM (
    SELECT *, row_number() OVER (ORDER BY map50_95 DESC NULLS LAST, experiment, config_id) AS position
    FROM summary
) n LEFT JOIN (
    SELECT config_id, map50_95,
           row_number() OVER (ORDER BY map50_95 DESC NULLS LAST, experiment, config_id) AS position
    FROM (
        SELECT p.config_id, p.experiment, max(CASE WHEN NOT isnan(e.map50_95) THEN e.map50_95 END) AS map50_95
        FROM pairs p JOIN epoch_logs e ON e.file_id = p.file_id AND p.summary_ok
        WHERE e.ingested_at < TIMESTAMP '2026-01-01 00:00:00'
        GROUP BY p.config_id, p.experiment
    ) WHERE map50_95 IS NOT NULL
) b USING (config_id)
""")

CHART_CURVES = _with("""
SELECT file_id, measure, (epoch - lo) * 200 // (hi - lo + 1) AS bin, experiment,
       min(epoch) AS first_epoch, max(epoch) AS last_epoch, count(*) AS n_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value
FROM (
    SELECT r.file_id, r.experiment, e.epoch, m.measure,
           CASE m.measure WHEN 'map50_95' THEN e.map50_95 WHEN 'lr_pg0' THEN e.lr_pg0
                ELSE e.train_cls_loss END AS value,
           min(e.epoch) OVER (PARTITION BY r.file_id) AS lo, max(e.epoch) OVER (PARTITION BY r.file_id) AS hi
    FROM runs r
    JOIN (SELECT DISTINCT * EXCLUDE (logged_at, ingested_at) FROM epoch_logs) e USING (file_id)
    CROSS JOIN (VALUES ('map50_95'), ('train_cls_loss'), ('lr_pg0')) m (measure)
    WHERE r.read_error IS NULL AND e.epoch IS NOT NULL
)
WHERE value IS NOT NULL AND NOT isnan(value)
GROUP BY ALL
""")

NAME_CONFLICTS = _with("""
SELECT config_id, field, experiment, in_name, in_config
FROM (
    SELECT config_id, experiment, 'model' AS field, string_split(experiment, '_')[1] AS in_name,
           model_version || model_size AS in_config
    FROM valid
    UNION ALL
    SELECT config_id, experiment, 'pretrained',
           CASE list_filter(string_split(experiment, '_'), lambda p: p IN ('pretrained', 'scratch'))[1]
                WHEN 'pretrained' THEN 'true' WHEN 'scratch' THEN 'false' END,
           CAST(coalesce(pretrained, false) AS VARCHAR)
    FROM valid
    UNION ALL
    SELECT config_id, experiment, 'rect_mode', nullif(lower(regexp_extract(experiment, 'rect(True|False)', 1)), ''),
           CAST(coalesce(rect_mode, false) AS VARCHAR)
    FROM valid
)
WHERE in_name <> in_config
""")

SETTING_SCORES = _with("""
SELECT setting, value, count(*) AS n_runs, max(map50_95) AS best_map50_95, avg(map50_95) AS mean_map50_95,
       avg(peer) AS peer_map50_95
FROM (
    SELECT s.map50_95, avg(s.map50_95) OVER (PARTITION BY s.model_size) AS peer, n.setting,
           CASE n.setting WHEN 'version' THEN k.version WHEN 'model_size' THEN s.model_size
                WHEN 'pretrained' THEN CAST(coalesce(v.pretrained, false) AS VARCHAR)
                WHEN 'freeze_layers' THEN nullif(v.freeze_layers, '')
                WHEN 'rect_mode' THEN CAST(coalesce(v.rect_mode, false) AS VARCHAR)
                WHEN 'epochs' THEN CAST(v.epochs AS VARCHAR) ELSE CAST(v.early_stop_epochs AS VARCHAR) END AS value
    FROM summary s JOIN valid v USING (config_id) JOIN config_keys k USING (config_id)
    CROSS JOIN (VALUES ('version'), ('model_size'), ('pretrained'), ('freeze_layers'), ('rect_mode'), ('epochs'),
                       ('early_stop_epochs')) n (setting)
)
GROUP BY setting, value
""")

RUN_RESTARTS = _with("""
, usable AS (
    SELECT DISTINCT log_row_id, file_id, row_idx, epoch, logged_at, CASE WHEN NOT isnan(map50_95) THEN map50_95 END AS score
    FROM epoch_logs SEMI JOIN (SELECT file_id FROM runs WHERE read_error IS NULL) USING (file_id) WHERE epoch IS NOT NULL
),
marked AS (
    SELECT *, CASE WHEN epoch > lag(epoch) OVER w THEN 0 ELSE 1 END AS starts
    FROM usable WINDOW w AS (PARTITION BY file_id ORDER BY row_idx, log_row_id)
),
numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY file_id ORDER BY row_idx, log_row_id) AS part,
           row_number() OVER (PARTITION BY file_id ORDER BY row_idx, log_row_id) AS n
    FROM marked
),
parts AS (
    SELECT file_id, CAST(part AS BIGINT) AS part, arg_min(row_idx, n) AS first_row_idx, arg_min(logged_at, n) AS started_at,
           arg_min(epoch, n) AS first_epoch, arg_max(epoch, n) AS last_epoch, count(*) AS n_rows, max(score) AS best_map50_95
    FROM numbered GROUP BY file_id, part
)
SELECT p.file_id, part, experiment, first_row_idx, started_at, first_epoch, last_epoch, n_rows, best_map50_95,
       lag(last_epoch) OVER (PARTITION BY p.file_id ORDER BY part) - first_epoch + 1 AS epochs_redone
FROM parts p JOIN runs USING (file_id)
QUALIFY max(part) OVER (PARTITION BY p.file_id) > 1
""")

SETTING_EFFECTS = _with("""
, given AS (
    SELECT s.config_id, s.map50_95, s.latency_ms, k.version AS a, s.model_size AS b,
           CAST(coalesce(v.pretrained, false) AS VARCHAR) AS c, nullif(v.freeze_layers, '') AS d,
           CAST(coalesce(v.rect_mode, false) AS VARCHAR) AS e, k.descriptor AS f
    FROM summary s JOIN valid v USING (config_id) JOIN config_keys k USING (config_id)
),
long AS (
    SELECT 'version' AS setting, a AS value, [b, c, d, e, f] AS others, map50_95, latency_ms FROM given
    UNION ALL SELECT 'model_size', b, [a, c, d, e, f], map50_95, latency_ms FROM given
    UNION ALL SELECT 'pretrained', c, [a, b, d, e, f], map50_95, latency_ms FROM given
    UNION ALL SELECT 'freeze_layers', d, [a, b, c, e, f], map50_95, latency_ms FROM given
    UNION ALL SELECT 'rect_mode', e, [a, b, c, d, f], map50_95, latency_ms FROM given
    UNION ALL SELECT 'descriptor', f, [a, b, c, d, e], map50_95, latency_ms FROM given
),
means AS (
    SELECT setting, others, value, avg(map50_95) AS score, avg(latency_ms) AS latency FROM long GROUP BY ALL
)
SELECT x.setting, x.value AS value_a, y.value AS value_b, count(*) AS n_sets,
       avg(y.score - x.score) AS map50_95_effect, avg(y.latency - x.latency) AS latency_effect_ms
FROM means x JOIN means y ON x.setting = y.setting AND x.others IS NOT DISTINCT FROM y.others
    AND y.value IS NOT NULL AND (x.value IS NULL OR x.value < y.value)
GROUP BY ALL
""")

DEPLOYMENT_CHOICE = _with("""
, exports AS (
    SELECT * FROM benchmark_rows WHERE model IS NOT NULL AND device IS NOT NULL AND format IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collection_id, model, device, format ORDER BY row_idx DESC, bench_row_id DESC) = 1
)
SELECT e.device, CAST(budget AS DOUBLE) AS budget_ms, s.config_id, s.experiment, e.format, e.latency_ms, s.map50_95,
       s.map50 - CASE WHEN NOT isnan(e.map50) THEN e.map50 END AS export_loss
FROM summary s JOIN exports e ON e.collection_id = s.collection_id AND e.model = s.experiment
JOIN (VALUES (5), (10), (20), (40)) b (budget) ON NOT isnan(e.latency_ms) AND e.latency_ms <= budget
QUALIFY row_number() OVER (PARTITION BY e.device, budget
    ORDER BY s.map50_95 DESC, e.latency_ms, s.experiment, s.config_id, e.format) = 1
""")

REFERENCE_QUERIES = {
    "run_restarts": RUN_RESTARTS,
    "setting_effects": SETTING_EFFECTS,
    "deployment_choice": DEPLOYMENT_CHOICE,
    "run_status": RUN_STATUS,
    "progress_since": PROGRESS_SINCE,
    "chart_curves": CHART_CURVES,
    "name_conflicts": NAME_CONFLICTS,
    "setting_scores": SETTING_SCORES,
    "best_checkpoint": BEST_CHECKPOINT,
    "best_epoch_by_metric": BEST_EPOCH_BY_METRIC,
    "peak_by_experiment": PEAK_BY_EXPERIMENT,
    "latest_benchmark": LATEST_BENCHMARK,
    "peak_by_series": PEAK_BY_SERIES,
    "distinct_series": DISTINCT_SERIES,
    "collection_counts": COLLECTION_COUNTS,
    "label_by_experiment": LABEL_BY_EXPERIMENT,
    "label_collisions": LABEL_COLLISIONS,
    "series_members": SERIES_MEMBERS,
    "top_experiment_epochs": TOP_EXPERIMENT_EPOCHS,
    "join_config_logs": JOIN_CONFIG_LOGS,
    "series_size_scaling": SERIES_SIZE_SCALING,
    "format_comparison": FORMAT_COMPARISON,
    "epochs_to_best": EPOCHS_TO_BEST,
    "frontier_any_cost": FRONTIER_ANY_COST,
    "series_frontier_share": SERIES_FRONTIER_SHARE,
    "collection_leaderboard": COLLECTION_LEADERBOARD,
    "benchmark_ghosts": BENCHMARK_GHOSTS,
    "near_miss_benchmark_names": NEAR_MISS_BENCHMARK_NAMES,
    "experiment_summary": EXPERIMENT_SUMMARY,
    "training_history": TRAINING_HISTORY,
    "training_curves": TRAINING_CURVES,
    "cost_tradeoff": COST_TRADEOFF,
    "precision_recall": PRECISION_RECALL,
    "ingest_diagnostics": INGEST_DIAGNOSTICS,
    "top_series_summary": TOP_SERIES_SUMMARY,
    "run_catalog": RUN_CATALOG,
    "repeated_log_rows": REPEATED_LOG_ROWS,
    "repeated_epochs": REPEATED_EPOCHS,
    "missing_logs": MISSING_LOGS,
    "missing_latency": MISSING_LATENCY,
    "orphan_logs": ORPHAN_LOGS,
    "duplicate_names": DUPLICATE_NAMES,
    "unknown_sizes": UNKNOWN_SIZES,
    "no_descriptor_runs": NO_DESCRIPTOR_RUNS,
    "missing_columns": MISSING_COLUMNS,
    "bad_logs": BAD_LOGS,
    "no_best_epoch": NO_BEST_EPOCH,
    "bad_configs": BAD_CONFIGS,
    "series_names": SERIES_NAMES,
    "experiment_labels": EXPERIMENT_LABELS,
    "size_order": SIZE_ORDER,
    "error_curves": ERROR_CURVES,
    "log_scale_curves": LOG_SCALE_CURVES,
    "experiment_from_path": EXPERIMENT_FROM_PATH,
    "canonical_headers": CANONICAL_HEADERS,
    "config_defaults": CONFIG_DEFAULTS,
    "benchmark_defaults": BENCHMARK_DEFAULTS,
    "slice_series": SLICE_SERIES,
    "series_rank": SERIES_RANK,
    "pareto_frontier_latency": PARETO_FRONTIER_LATENCY,
    "pareto_frontier_fps": PARETO_FRONTIER_FPS,
    "pareto_layers": PARETO_LAYERS,
    "leaderboard": LEADERBOARD,
    "top_experiments": TOP_EXPERIMENTS,
    "top_series": TOP_SERIES,
    "epoch_order": EPOCH_ORDER,
    "size_progression": SIZE_PROGRESSION,
    "sorted_labels": SORTED_LABELS,
}


def reference_queries() -> dict[str, str]:
    """Result name to its reference SQL."""
    return dict(REFERENCE_QUERIES)
