"""DuckDB SQL equivalents of the cohort queries."""

from riskframe.queries.shared_sql import CODE_FEATURES, NON_FEATURE_COLUMNS, SHARED_CTES

_STAY_COLUMNS = "encounter_id, patient_id, hospital_id, if(isnan(age), NULL, age) AS age, hospital_death"
_MEETS_MIN_STAY = "pre_icu_los_days >= 4 / 24 AND NOT isnan(pre_icu_los_days)"

ADULT_FILTER = f"SELECT {_STAY_COLUMNS} FROM encounters WHERE (age < 18) IS NOT TRUE"

FIRST_RECORD = f"""
SELECT DISTINCT {_STAY_COLUMNS} FROM encounters
WHERE encounter_id IN (SELECT min(encounter_id) FROM encounters GROUP BY patient_id)"""

COHORT_SELECT = f"{SHARED_CTES} SELECT {_STAY_COLUMNS} FROM cohort"

MIN_STAY_FILTER = f"{COHORT_SELECT} WHERE {_MEETS_MIN_STAY}"

FEATURE_PROJECTION = f"""{SHARED_CTES}
SELECT encounter_id, hospital_death, list_filter(
    [COLUMNS(* EXCLUDE ({NON_FEATURE_COLUMNS}, {CODE_FEATURES}))],
    lambda v: typeof(v) <> 'DOUBLE' OR v::VARCHAR <> 'nan')[1]
FROM training"""

COHORT_RULE_FLAGS = f"""
SELECT encounter_id, patient_id, is_adult,
    encounter_id = min(encounter_id) OVER patient AS is_first_record, meets_min_stay,
    is_adult AND encounter_id = min(encounter_id) FILTER (is_adult) OVER patient AS in_cohort,
    in_cohort AND meets_min_stay AS in_strict_cohort
FROM (
    SELECT DISTINCT encounter_id, patient_id, (age < 18) IS NOT TRUE AS is_adult,
        ({_MEETS_MIN_STAY}) IS TRUE AS meets_min_stay
    FROM encounters)
WINDOW patient AS (PARTITION BY patient_id)"""

COHORT_ACCOUNTING = f"""{SHARED_CTES}
SELECT measure, value FROM (
    SELECT COLUMNS(*)::VARCHAR FROM (
        SELECT count(*) AS raw_training_rows,
            count(*) FILTER (age < 18) AS known_pediatric_rows_age_lt_18_excluded,
            count(*) FILTER (age IS NULL OR isnan(age)) AS missing_age_rows_retained,
            count(DISTINCT patient_id) AS unique_patient_id_count,
            (SELECT count(*) FROM cohort) AS final_modeling_rows,
            'no' AS under_4_hour_icu_los_filter_applied
        FROM encounters))
UNPIVOT (value FOR measure IN (COLUMNS(*)))"""

BENCHMARK_SCORES = f"""{SHARED_CTES}
SELECT model, encounter_id, y AS observed_hospital_death, p AS predicted_mortality_probability
FROM clinical"""

BALANCED_WEIGHTS = f"""{SHARED_CTES}
SELECT encounter_id, hospital_death, count(*) OVER () / (
    count(DISTINCT hospital_death) OVER () * count(*) OVER (PARTITION BY hospital_death)
) AS sample_weight
FROM training"""
