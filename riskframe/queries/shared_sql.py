"""CTEs and SQL fragments shared by the DuckDB queries."""

TEXT_FEATURES = (
    "ethnicity, gender, hospital_admit_source, icu_admit_source, icu_stay_type, icu_type,"
    " apache_3j_bodysystem, apache_2_bodysystem"
)
CODE_FEATURES = "hospital_id, icu_id, apache_2_diagnosis, apache_3j_diagnosis"
NON_FEATURE_COLUMNS = (
    "hospital_death, encounter_id, patient_id, apache_4a_hospital_death_prob,"
    " apache_4a_icu_death_prob"
)


def names(columns: str) -> str:
    """Convert a comma-separated column list to SQL string literals."""
    return ", ".join(f"'{name}'" for name in columns.split(", "))


def snap_to_zero_sql(expression: str) -> str:
    """Build SQL that rounds near-zero values to zero to remove floating-point noise."""
    return f"if(abs({expression}) < 1e-12, 0, {expression})"


def cells(table: str) -> str:
    """Build SQL that unpivots stays to ``encounter_id``, ``variable``, ``value`` and ``text``."""
    return f"""(
    SELECT stay AS encounter_id, variable, if(isnan(value), NULL, value) AS value,
        NULL::VARCHAR AS text
    FROM (SELECT encounter_id AS stay, COLUMNS(* EXCLUDE ({TEXT_FEATURES}))::DOUBLE FROM {table})
    UNPIVOT INCLUDE NULLS (value FOR variable IN (COLUMNS(* EXCLUDE (stay))))
    UNION ALL
    SELECT encounter_id, variable, NULL, text
    FROM (SELECT encounter_id, {TEXT_FEATURES} FROM {table})
    UNPIVOT INCLUDE NULLS (text FOR variable IN ({TEXT_FEATURES})))"""


def metrics(scores_table: str, group_columns: str) -> str:
    """Build SQL for per-group counts and metrics from label ``y`` and probability ``p``."""
    return f"""(
    SELECT {group_columns}, count(*) AS n, sum(y)::BIGINT AS deaths, avg(p) AS mean_predicted_risk,
        avg(y) AS observed_mortality,
        (sum(y * mean_rank) - sum(y) * (sum(y) + 1) / 2)
            / nullif(sum(y) * sum(1 - y), 0) AS roc_auc,
        avg(precision) FILTER (y = 1) AS pr_auc, avg((p - y) * (p - y)) AS brier_score
    FROM (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
            avg(y) OVER (PARTITION BY {group_columns} ORDER BY p DESC) AS precision
        FROM {scores_table} WINDOW rising AS (PARTITION BY {group_columns} ORDER BY p))
    GROUP BY {group_columns})"""


def term_values_sql(stays_table: str, terms_table: str) -> str:
    """Build SQL that computes the transformed value ``x`` of each term for each stay."""
    return f"""(
    SELECT encounter_id, t.*, CASE kind
        WHEN 'numeric' THEN (coalesce(value, fill) - center) / scale
        WHEN 'indicator' THEN ((value IS NULL)::DOUBLE - center) / scale
        WHEN 'text' THEN (coalesce(text, 'missing') = category)::DOUBLE
        ELSE (coalesce(value, fill) = code)::DOUBLE END AS x
    FROM {cells(stays_table)} c JOIN {terms_table} t ON c.variable = raw_feature)"""


def probabilities_sql(stays_table: str) -> str:
    """Build SQL that computes each saved model's predicted ``probability`` for each stay."""
    return f"""(
    WITH RECURSIVE inputs AS MATERIALIZED (
        SELECT model, encounter_id, term_no, coefficient, x
        FROM {term_values_sql(stays_table, "saved_terms")}),
    walk AS (
        SELECT model, encounter_id, tree_no, node_no FROM saved_nodes, {stays_table} WHERE node_no = 0
        UNION ALL
        SELECT model, encounter_id, tree_no, if(x <= threshold, left_node, right_node)
        FROM walk JOIN saved_nodes USING (model, tree_no, node_no)
            JOIN inputs USING (model, encounter_id, term_no)),
    parts AS (
        SELECT model, encounter_id, term_no AS place, coefficient * x AS part
        FROM inputs WHERE coefficient IS NOT NULL
        UNION ALL
        SELECT model, encounter_id, tree_no, leaf_value
        FROM walk JOIN saved_nodes USING (model, tree_no, node_no) WHERE term_no IS NULL)
    SELECT model, encounter_id, if(
        family = 'forest', sum(part ORDER BY place) / count(*),
        1 / (1 + exp(-intercept - sum(part ORDER BY place)))) AS probability
    FROM parts JOIN (SELECT model, family, intercept FROM saved_models) USING (model)
    GROUP BY model, encounter_id, family, intercept)"""


SHARED_CTES = f"""
WITH cohort AS NOT MATERIALIZED (
    SELECT * FROM encounters WHERE age IS NULL OR isnan(age) OR age >= 18
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY encounter_id) = 1),
training AS NOT MATERIALIZED (SELECT * FROM cohort WHERE hospital_death IN (0, 1)),
new_stays AS (
    SELECT * FROM unlabeled_encounters QUALIFY row_number() OVER (PARTITION BY encounter_id) = 1),
variables AS (
    SELECT column_name AS variable, row_number() OVER () AS column_no, CASE
        WHEN column_name IN ({names(NON_FEATURE_COLUMNS)}) THEN 'none'
        WHEN column_name IN ({names(CODE_FEATURES)}) THEN 'code'
        WHEN column_type = 'VARCHAR' THEN 'text' ELSE 'numeric' END AS role
    FROM (DESCRIBE encounters)),
scores AS (
    SELECT *, observed_hospital_death AS y, predicted_mortality_probability AS p
    FROM logged_scores WHERE y IN (0, 1) AND p BETWEEN 0 AND 1 AND NOT isnan(p)),
clinical AS (
    SELECT 'apache_4a_hospital_death_prob' AS model, encounter_id, hospital_id,
        hospital_death AS y, apache_4a_hospital_death_prob AS p
    FROM training WHERE p BETWEEN 0 AND 1 AND NOT isnan(p)),
all_scores AS (SELECT model, encounter_id, hospital_id, y, p FROM scores UNION ALL FROM clinical),
saved_terms AS (
    SELECT model, family, intercept, unnest(terms, recursive := true) FROM saved_models),
saved_nodes AS (SELECT model, unnest(nodes, recursive := true) FROM saved_models)"""
