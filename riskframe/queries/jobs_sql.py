"""DuckDB SQL equivalents of the end-to-end job outputs."""

from riskframe.operators.quality import FLAGS
from riskframe.queries.evaluation_sql import MODEL_COMPARISON, PREDICTION_FILE_CHECK
from riskframe.queries.explanation_sql import case_selection_sql, contributions_sql
from riskframe.queries.profile_sql import CONTINUOUS_SUMMARY, OUTCOME_SUMMARY
from riskframe.queries.shared_sql import (
    NON_FEATURE_COLUMNS,
    SHARED_CTES,
    cells,
    names,
    probabilities_sql,
)

PROFILE_RUN = OUTCOME_SUMMARY

EVALUATION_RUN = MODEL_COMPARISON

PREDICT_RUN = f"""{SHARED_CTES}
SELECT encounter_id, hospital_death FROM output_template LEFT JOIN (
    SELECT encounter_id, 1 / (1 + exp(-base_value - sum(contribution))) AS hospital_death
    FROM {contributions_sql("new_stays")} WHERE model = 'prior_elastic_net'
    GROUP BY encounter_id, base_value
) USING (encounter_id)"""

EXPLAIN_RUN = f"""{SHARED_CTES},
chosen AS (
    FROM {case_selection_sql("scores SEMI JOIN cohort USING (encounter_id)")} WHERE model = 'prior_elastic_net'),
chosen_stays AS (FROM cohort SEMI JOIN chosen USING (encounter_id))
SELECT case_type, encounter_id, raw_feature, contribution, base_value
FROM chosen JOIN {contributions_sql("chosen_stays")} USING (model, encounter_id)"""

AUDIT_RUN = f"""{SHARED_CTES}
SELECT 'no_leakage' AS check_name, model,
    bool_and(raw_feature NOT IN ({names(NON_FEATURE_COLUMNS)})) AS passed
FROM saved_terms GROUP BY model
UNION ALL
SELECT 'predictions_valid', model, coalesce(passed, false)
FROM saved_models LEFT JOIN ({PREDICTION_FILE_CHECK}) USING (model)
UNION ALL
SELECT 'model_scores', model,
    count(*) FILTER (probability BETWEEN 0 AND 1) = (SELECT count(*) FROM new_stays)
FROM saved_models LEFT JOIN {probabilities_sql("new_stays")} USING (model) GROUP BY model
UNION ALL
SELECT 'oof_present', model, model IN (SELECT model FROM scores) FROM saved_models
UNION ALL
SELECT 'benchmark_present', 'apache_4a_hospital_death_prob', count(*) > 0 FROM clinical"""

STAY_QUALITY_RUN = f"""{SHARED_CTES},
readings AS MATERIALIZED (
    SELECT DISTINCT source, encounter_id, variable, value FROM (
        SELECT 'encounters' AS source, * FROM {cells("encounters")}
        UNION ALL SELECT 'unlabeled_encounters', * FROM {cells("unlabeled_encounters")})
    WHERE value IS NOT NULL),
judged AS (
    SELECT own.source, own.encounter_id, own.variable AS column_name, own.value,
        suffix(own.variable, '_min') AND own.value > highest.value AS min_above_max,
        prefix(own.variable, 'h1_') AND if(suffix(own.variable, '_min'),
            own.value < daily.value, own.value > daily.value) AS hour_outside_day,
        own.variable IN {(*FLAGS, "hospital_death")} AND own.value NOT IN (0, 1) AS not_binary,
        suffix(own.variable, '_death_prob') AND own.value NOT BETWEEN 0 AND 1 AS not_probability,
        n_nonmissing IS NOT NULL AND own.value < 0 AS negative,
        q1 < q3 AND greatest(q1 - own.value, own.value - q3) > 10 * (q3 - q1) + 1e-9 AS extreme
    FROM readings own LEFT JOIN ({CONTINUOUS_SUMMARY}) USING (variable)
        LEFT JOIN readings highest ON own.source = highest.source
            AND own.encounter_id = highest.encounter_id
            AND regexp_replace(own.variable, '_min$', '_max') = highest.variable
        LEFT JOIN readings daily ON own.source = daily.source
            AND own.encounter_id = daily.encounter_id
            AND regexp_replace(own.variable, '^h1_', 'd1_') = daily.variable)
SELECT source, encounter_id, rule, column_name, value FROM judged UNPIVOT (broken FOR rule IN (
    min_above_max, hour_outside_day, not_binary, not_probability, negative, extreme))
WHERE broken"""
