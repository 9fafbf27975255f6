"""DuckDB SQL equivalents of the cohort profiling queries."""

from riskframe.queries.shared_sql import SHARED_CTES, cells

_COHORT_VALUES = f"{cells('cohort')} JOIN variables USING (variable)"
_IS_FLAG = "count(*) FILTER (value NOT IN (0, 1)) = 0"
_CONTINUOUS_AGGREGATES = """
    quantile_cont(value, 0.5) AS median, quantile_cont(value, 0.25) AS q1,
    quantile_cont(value, 0.75) AS q3, avg(value) AS mean, stddev_samp(value) AS std"""
_BINARY_AGGREGATES = """
    count(*) FILTER (value = 1) AS positive_count,
    100 * count(*) FILTER (value = 1) / nullif(count(value), 0) AS positive_percent"""

MISSINGNESS = f"""{SHARED_CTES}
SELECT variable, count(encounter_id) FILTER (value IS NULL AND text IS NULL) AS n_missing,
    n_missing / nullif(count(encounter_id), 0) AS missing_fraction,
    100 * missing_fraction AS missing_percent,
    (row_number() OVER (ORDER BY n_missing DESC, variable))::INT AS missing_rank,
    missing_rank <= 30 AS in_top_30
FROM variables LEFT JOIN {cells("cohort")} USING (variable) GROUP BY variable"""

MISSINGNESS_BY_HOSPITAL = f"""{SHARED_CTES}
SELECT *, n_missing / n AS missing_fraction,
    sum(n_missing) OVER everywhere / sum(n) OVER everywhere AS cohort_missing_fraction
FROM (
    SELECT hospital_id, variable, count(*) AS n,
        count(*) FILTER (value IS NULL AND text IS NULL) AS n_missing
    FROM {_COHORT_VALUES} JOIN cohort USING (encounter_id)
    WHERE role <> 'none' AND variable <> 'hospital_id' GROUP BY ALL)
WINDOW everywhere AS (PARTITION BY variable)"""

CONTINUOUS_SUMMARY = f"""{SHARED_CTES}
SELECT variable, count(value) AS n_nonmissing, {_CONTINUOUS_AGGREGATES}
FROM variables LEFT JOIN {cells("cohort")} USING (variable) WHERE role = 'numeric' GROUP BY ALL"""

BINARY_SUMMARY = f"""{SHARED_CTES}
SELECT variable, count(value) AS n_nonmissing, {_BINARY_AGGREGATES}
FROM variables LEFT JOIN {cells("cohort")} USING (variable) WHERE role = 'numeric'
GROUP BY variable HAVING {_IS_FLAG}"""

OUTCOME_SUMMARY = f"""{SHARED_CTES},
chosen AS (
    SELECT if(hospital_death = 1, 'non_survivor', 'survivor') AS outcome_group, variable, value
    FROM {cells("training")} JOIN training USING (encounter_id)
    WHERE variable IN (
        'age', 'bmi', 'apache_4a_hospital_death_prob', 'd1_heartrate_max', 'd1_mbp_min',
        'd1_spo2_min', 'd1_lactate_max', 'd1_creatinine_max', 'd1_bun_max', 'gcs_motor_apache',
        'ventilated_apache', 'intubated_apache', 'hepatic_failure', 'immunosuppression'))
SELECT outcome_group, variable, 'continuous' AS type, count(value) AS n_nonmissing, {_CONTINUOUS_AGGREGATES}
FROM chosen GROUP BY outcome_group, variable HAVING NOT {_IS_FLAG}
UNION ALL BY NAME
SELECT outcome_group, variable, 'binary' AS type, count(value) AS n_nonmissing, {_BINARY_AGGREGATES}
FROM chosen GROUP BY outcome_group, variable HAVING {_IS_FLAG}"""

NUMERIC_SCREEN = f"""{SHARED_CTES}
SELECT variable, count(value) AS n_nonmissing,
    (row_number() OVER (ORDER BY n_nonmissing DESC, variable))::INT AS completeness_rank,
    completeness_rank <= 50 AS selected
FROM {_COHORT_VALUES} WHERE role IN ('numeric', 'code')
GROUP BY variable HAVING count(DISTINCT value) > 1"""
