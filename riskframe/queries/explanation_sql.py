"""DuckDB SQL equivalents of the case selection and linear model explanation queries."""

from riskframe.queries.shared_sql import SHARED_CTES, snap_to_zero_sql, term_values_sql


def case_selection_sql(scores_table: str) -> str:
    """Build a subquery for each model's most confident prediction per confusion matrix category."""
    return f"""(
    SELECT model, case_type, encounter_id, y AS observed_hospital_death,
        p AS predicted_mortality_probability
    FROM (
        SELECT *, CASE
            WHEN p >= 0.8 THEN if(y = 1, 'true_positive', 'false_positive')
            WHEN y = 0 AND p <= 0.05 THEN 'true_negative'
            WHEN y = 1 AND p <= 0.2 THEN 'false_negative' END AS case_type
        FROM {scores_table})
    WHERE case_type IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY model, case_type ORDER BY if(p >= 0.8, -p, p), encounter_id) = 1)"""


def contributions_sql(stays_table: str) -> str:
    """Build a subquery for each raw feature's log-odds contribution per linear model and stay."""
    return f"""(
    SELECT model, encounter_id, raw_feature, {snap_to_zero_sql("sum(coefficient * x)")} AS contribution,
        intercept AS base_value
    FROM {term_values_sql(stays_table, "saved_terms")} WHERE family = 'linear' GROUP BY ALL)"""


CASE_SELECTION = f"{SHARED_CTES} FROM {case_selection_sql('scores')}"

TOP_COEFFICIENTS = f"""{SHARED_CTES}
SELECT model, direction, (row_number() OVER (
        PARTITION BY model, direction
        ORDER BY if(direction = 'lowest', coefficient, -coefficient), term_no
    ))::INT AS coefficient_rank,
    transformed_feature, raw_feature, coefficient, abs(coefficient) AS abs_coefficient
FROM (SELECT *, unnest(['highest', 'lowest']) AS direction FROM saved_terms WHERE family = 'linear')
QUALIFY coefficient_rank <= 15"""

LINEAR_CONTRIBUTIONS = f"{SHARED_CTES} FROM {contributions_sql('new_stays')}"

LINEAR_SHAP = f"""{SHARED_CTES},
background AS (
    SELECT model, raw_feature, avg(contribution) AS mean,
        sum(mean) OVER (PARTITION BY model) AS total
    FROM {contributions_sql("cohort")} GROUP BY model, raw_feature)
SELECT model, encounter_id, raw_feature, {snap_to_zero_sql("contribution - mean")} AS shap_value,
    base_value + total AS base_value
FROM {contributions_sql("new_stays")} JOIN background USING (model, raw_feature)"""
