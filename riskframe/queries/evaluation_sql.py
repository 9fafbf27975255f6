"""DuckDB SQL equivalents of the scoring, evaluation and validation queries."""

from riskframe.queries.shared_sql import (
    SHARED_CTES,
    metrics,
    probabilities_sql,
    snap_to_zero_sql,
)

_METRICS = "roc_auc, pr_auc, brier_score"


def confusion_counts_sql(group_cols: str, thresholds: str) -> str:
    """Build a subquery for the confusion counts of valid scores per group and threshold."""
    return f"""(
    SELECT {group_cols}, threshold,
        count(*) FILTER (y = 0 AND p < threshold) AS tn,
        count(*) FILTER (y = 0 AND p >= threshold) AS fp,
        count(*) FILTER (y = 1 AND p < threshold) AS fn,
        count(*) FILTER (y = 1 AND p >= threshold) AS tp
    FROM (SELECT *, unnest([{thresholds}]::DOUBLE[]) AS threshold FROM scores) GROUP BY ALL)"""


_RATES = """threshold,
    (tp + tn) / (tn + fp + fn + tp) AS accuracy, tp / greatest(tp + fn, 1) AS sensitivity_recall,
    tn / greatest(tn + fp, 1) AS specificity, tp / greatest(tp + fp, 1) AS precision,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, tn, fp, fn, tp"""

_WITH_POINTS = f"""{SHARED_CTES},
points AS (
    SELECT model, threshold,
        (sum(deaths) OVER falling)::BIGINT AS tp, (sum(survivors) OVER falling)::BIGINT AS fp,
        nullif(sum(deaths) OVER (PARTITION BY model), 0) AS all_deaths,
        nullif(sum(survivors) OVER (PARTITION BY model), 0) AS all_survivors,
        row_number() OVER falling > 1 AND deaths = lead(deaths, 1, -1) OVER falling
            AND survivors = lead(survivors, 1, -1) OVER falling AS redundant
    FROM (
        SELECT model, p AS threshold, sum(y) AS deaths, sum(1 - y) AS survivors
        FROM all_scores GROUP BY ALL)
    WINDOW falling AS (PARTITION BY model ORDER BY threshold DESC))"""

SCORE_SAVED_MODELS = f"{SHARED_CTES} FROM {probabilities_sql('new_stays')}"

TEMPLATE_PREDICTIONS = f"""{SHARED_CTES}
SELECT model, encounter_id, probability AS hospital_death
FROM (SELECT model, encounter_id FROM saved_models, output_template)
    LEFT JOIN {probabilities_sql("new_stays")} USING (model, encounter_id)"""

SAVED_MODEL_METRICS = f"""{SHARED_CTES},
scored AS (
    SELECT model, hospital_death AS y, probability AS p
    FROM {probabilities_sql("training")} JOIN training USING (encounter_id))
SELECT * EXCLUDE (deaths) FROM {metrics("scored", "model")}"""

BENCHMARK_METRICS = f"""{SHARED_CTES}
SELECT coalesce(max(n), 0) AS n, max(roc_auc) AS roc_auc, max(pr_auc) AS pr_auc,
    max(brier_score) AS brier_score
FROM {metrics("clinical", "model")}"""

MODEL_COMPARISON = (
    f"{SHARED_CTES} SELECT model, n, {_METRICS} FROM {metrics('all_scores', 'model')}"
)

FOLD_METRICS = f"""{SHARED_CTES}
SELECT model, fold, n, deaths, {_METRICS} FROM {metrics("scores", "model, fold")}"""

CV_SUMMARY = f"""{SHARED_CTES}
SELECT model, count(*)::INT AS n_folds,
    avg(roc_auc) AS roc_auc_mean, {snap_to_zero_sql("stddev_samp(roc_auc)")} AS roc_auc_std,
    avg(pr_auc) AS pr_auc_mean, {snap_to_zero_sql("stddev_samp(pr_auc)")} AS pr_auc_std,
    avg(brier_score) AS brier_score_mean, {snap_to_zero_sql("stddev_samp(brier_score)")} AS brier_score_std,
    (row_number() OVER (ORDER BY roc_auc_mean DESC NULLS LAST, model))::INT AS model_rank
FROM {metrics("scores", "model, fold")} GROUP BY model"""

FOLD_THRESHOLD_METRICS = f"""{SHARED_CTES}
SELECT model, fold, {_RATES} FROM {confusion_counts_sql("model, fold", "0.1, 0.2, 0.3, 0.5")}"""

FLAGGED_WORKLOAD = f"""{SHARED_CTES}
SELECT model, {_RATES}, tp + fp AS flagged_high_risk,
    100 * (tp + fp) / (tn + fp + fn + tp) AS flagged_high_risk_percent,
    threshold IN (0.1, 0.2, 0.3) AS recommended
FROM {confusion_counts_sql("model", "0.05, 0.1, 0.2, 0.3, 0.5")}"""

ROC_CURVE = f"""{_WITH_POINTS}
SELECT model, threshold, tp, fp, fp / all_survivors AS fpr, tp / all_deaths AS tpr
FROM points WHERE NOT redundant
UNION ALL
SELECT DISTINCT model, NULL, 0, 0, 0 / all_survivors, 0 / all_deaths FROM points"""

PR_CURVE = f"""{_WITH_POINTS}
SELECT model, threshold, tp + fp AS flagged, tp, tp / (tp + fp) AS precision,
    tp / all_deaths AS recall
FROM points
UNION ALL
SELECT DISTINCT model, NULL, 0, 0, 1, 0 FROM points"""

CALIBRATION_DECILES = f"""{SHARED_CTES},
edges AS (
    SELECT model, list(DISTINCT sorted[tenths // 10 + 1] + tenths % 10 / 10
        * (sorted[(tenths + 9) // 10 + 1] - sorted[tenths // 10 + 1])) AS edges
    FROM (
        SELECT model, sorted, (len(sorted) - 1) * unnest(range(11)) AS tenths
        FROM (SELECT model, list(p ORDER BY p) AS sorted FROM scores GROUP BY model))
    GROUP BY model)
SELECT model, greatest(len(list_filter(edges, lambda edge: edge < p)) - 1, 0)::INT AS risk_decile,
    count(*) AS n, avg(p) AS mean_predicted_risk, avg(y) AS observed_mortality,
    min(p) AS min_predicted_risk, max(p) AS max_predicted_risk
FROM scores JOIN edges USING (model) GROUP BY ALL"""

RISK_HISTOGRAM = f"""{SHARED_CTES},
bins AS (
    SELECT *, bin_no * 0.025::DOUBLE AS bin_low, (bin_no + 1) * 0.025::DOUBLE AS bin_high
    FROM (
        SELECT *, unnest(range(40))::INT AS bin_no
        FROM (SELECT model, y, count(*) AS total FROM scores GROUP BY ALL)))
SELECT b.model, b.y AS observed_hospital_death, bin_no, bin_low, bin_high, count(p) AS n,
    count(p) / 0.025::DOUBLE / max(total) AS density
FROM bins b LEFT JOIN scores s
    ON b.model = s.model AND b.y = s.y AND p >= bin_low AND p < if(bin_no = 39, 2, bin_high)
GROUP BY ALL"""

HOSPITAL_METRICS = f"""{SHARED_CTES}
SELECT * EXCLUDE (observed_mortality) FROM {metrics("all_scores", "model, hospital_id")}"""

SUBGROUP_METRICS = f"""{SHARED_CTES},
described AS (
    SELECT model, y, p, attribute, coalesce(value, 'missing') AS subgroup
    FROM scores JOIN (
        FROM (SELECT DISTINCT encounter_id, gender, ethnicity, icu_type FROM encounters)
        UNPIVOT INCLUDE NULLS (value FOR attribute IN (gender, ethnicity, icu_type))
    ) USING (encounter_id))
SELECT * EXCLUDE (observed_mortality) FROM {metrics("described", "model, attribute, subgroup")}"""

PAIRED_BENCHMARK_COMPARISON = f"""{SHARED_CTES},
pairs AS (SELECT s.model, c.y, s.p, c.p AS rival FROM scores s JOIN clinical c USING (encounter_id))
SELECT model, m.n, m.roc_auc AS model_roc_auc, b.roc_auc AS benchmark_roc_auc,
    m.pr_auc AS model_pr_auc, b.pr_auc AS benchmark_pr_auc,
    m.brier_score AS model_brier_score, b.brier_score AS benchmark_brier_score
FROM {metrics("pairs", "model")} m
    JOIN {metrics("(SELECT model, y, rival AS p FROM pairs)", "model")} b USING (model)"""

_COVERAGE_FAULTS = f"""{SHARED_CTES},
matched AS (
    SELECT model, encounter_id, y, hospital_death,
        count(*) OVER (PARTITION BY model, encounter_id) AS n
    FROM scores LEFT JOIN training USING (encounter_id))
SELECT model, n_rows, n_rows - count(y) AS n_invalid,
    (SELECT count(*) FROM training)
        - count(DISTINCT encounter_id) FILTER (hospital_death IS NOT NULL) AS n_unscored,
    count(DISTINCT encounter_id) FILTER (hospital_death IS NOT NULL AND n > 1) AS n_repeated,
    count(y) FILTER (hospital_death IS NULL) AS n_outside,
    count(y) FILTER (y <> hospital_death) AS n_label_mismatch
FROM (SELECT model, count(*) AS n_rows FROM logged_scores GROUP BY ALL)
    LEFT JOIN matched USING (model)
GROUP BY model, n_rows"""

SCORE_COVERAGE_CHECK = f"""
SELECT *, n_invalid + n_unscored + n_repeated + n_outside + n_label_mismatch = 0 AS passed
FROM ({_COVERAGE_FAULTS})"""

PREDICTION_FILE_CHECK = """
SELECT *, n_rows = expected_rows AND n_missing + n_out_of_range = 0 AS passed
FROM (
    SELECT model, count(*) AS n_rows, (SELECT count(*) FROM output_template) AS expected_rows,
        count(*) FILTER (if(isnan(hospital_death), NULL, hospital_death) IS NULL) AS n_missing,
        count(*) FILTER (if(isnan(hospital_death), NULL, hospital_death) NOT BETWEEN 0 AND 1)
            AS n_out_of_range
    FROM delivered_predictions GROUP BY model)"""

AUC_DIFFERENCE_TEST = f"""{SHARED_CTES},
latest AS (
    SELECT model, encounter_id, hospital_death AS y, predicted_mortality_probability AS p
    FROM logged_scores JOIN training USING (encounter_id) WHERE p BETWEEN 0 AND 1 AND NOT isnan(p)
    QUALIFY row_number() OVER (PARTITION BY model, encounter_id ORDER BY scored_at DESC, p DESC) = 1
    UNION ALL SELECT model, encounter_id, y, p FROM clinical),
wins AS (
    SELECT own.model, other.model AS rival, encounter_id, y,
        (rank() OVER everyone + count(*) OVER everyone - rank() OVER alike - count(*) OVER alike)
            / 2 AS below,
        count(*) OVER (PARTITION BY own.model, other.model)
            - count(*) OVER (PARTITION BY own.model, other.model, y) AS opponents
    FROM latest own JOIN latest other USING (encounter_id, y)
    WINDOW everyone AS (PARTITION BY own.model, other.model ORDER BY own.p),
        alike AS (PARTITION BY own.model, other.model, y ORDER BY own.p)),
leads AS (
    SELECT a.model AS model_a, b.model AS model_b, a.y,
        (2 * a.y - 1) * (a.below - b.below) / nullif(a.opponents, 0) AS ahead
    FROM wins a JOIN wins b
        ON a.model = b.rival AND a.rival = b.model AND a.encounter_id = b.encounter_id
    WHERE a.model < b.model),
moments AS (
    SELECT model_a, model_b, count(*) AS n, sum(y)::BIGINT AS deaths,
        avg(ahead) FILTER (y = 1) AS mean,
        sqrt(var_samp(ahead) FILTER (y = 1) / sum(y)
            + var_samp(ahead) FILTER (y = 0) / sum(1 - y)) AS spread
    FROM leads GROUP BY model_a, model_b)
SELECT model_a, model_b, n, deaths, {snap_to_zero_sql("mean")} AS auc_difference,
    {snap_to_zero_sql("spread")} AS std_error, {snap_to_zero_sql("mean - 1.96 * spread")} AS ci_low,
    {snap_to_zero_sql("mean + 1.96 * spread")} AS ci_high
FROM moments"""
