"""DuckDB SQL equivalents of the preprocessing queries."""

from riskframe.queries.shared_sql import (
    CODE_FEATURES,
    TEXT_FEATURES,
    SHARED_CTES,
    cells,
    names,
    term_values_sql,
)

_WITH_TERMS = f"""{SHARED_CTES},
seen AS (FROM {cells("training")} JOIN variables USING (variable)),
fills AS (
    SELECT variable, quantile_cont(value, 0.5) AS fill FROM seen WHERE role = 'numeric' GROUP BY ALL
    UNION ALL
    SELECT variable, value FROM seen WHERE role = 'code' AND value IS NOT NULL
    GROUP BY variable, value
    QUALIFY row_number() OVER (PARTITION BY variable ORDER BY count(*) DESC, value) = 1),
scaled AS (
    SELECT 1 AS kind_no, 'numeric' AS kind, column_no, variable, fill, coalesce(value, fill) AS x
    FROM seen JOIN fills USING (variable) WHERE role = 'numeric' AND fill IS NOT NULL
    UNION ALL
    SELECT 2, 'indicator', column_no, variable, NULL, (value IS NULL)::DOUBLE
    FROM seen WHERE role = 'numeric' QUALIFY bool_or(value IS NULL) OVER (PARTITION BY variable)),
terms AS (
    SELECT *, variable AS raw_feature,
        (row_number() OVER (ORDER BY kind_no, column_no, category, code) - 1)::INT AS term_no,
        CASE kind WHEN 'numeric' THEN variable WHEN 'indicator' THEN 'missingindicator_' || variable
            ELSE variable || '_' || coalesce(category, regexp_replace(code::VARCHAR, '[.]0$', ''))
        END AS transformed_feature
    FROM (
        SELECT kind_no, kind, column_no, variable, fill, avg(x) AS center,
            if(min(x) = max(x), 1, stddev_pop(x)) AS scale
        FROM scaled GROUP BY ALL
        UNION ALL BY NAME
        SELECT DISTINCT 3 AS kind_no, role AS kind, column_no, variable,
            coalesce(text, 'missing') AS category
        FROM seen WHERE role = 'text'
        UNION ALL BY NAME
        SELECT DISTINCT 4 AS kind_no, role AS kind, column_no, variable, fill, value AS code
        FROM seen JOIN fills USING (variable) WHERE role = 'code' AND value IS NOT NULL))"""

_FILLED_CODES = ", ".join(
    f"""coalesce(if(isnan({name}), NULL, {name}),
        cast_to_type((SELECT fill FROM fills WHERE variable = '{name}'), {name})) AS {name}"""
    for name in CODE_FEATURES.split(", ")
)

IMPUTE_MEDIAN = f"""{_WITH_TERMS}
SELECT encounter_id, raw_feature, coalesce(c.value, fill) AS value,
    if(variable IN (SELECT variable FROM terms WHERE kind = 'indicator'),
        (c.value IS NULL)::INT, NULL) AS missing_indicator
FROM {cells("new_stays")} c JOIN terms USING (variable) WHERE kind = 'numeric'"""

IMPUTE_CATEGORIES = f"""{_WITH_TERMS}
SELECT encounter_id, coalesce(COLUMNS([{names(TEXT_FEATURES)}]), 'missing'), {_FILLED_CODES}
FROM new_stays"""

ONE_HOT = f"""{_WITH_TERMS}
SELECT encounter_id, raw_feature, count(*)::INT AS n_categories,
    (min(term_no) FILTER (x = 1) - min(term_no))::INT AS hot_index
FROM {term_values_sql("new_stays", "terms")} WHERE kind IN ('text', 'code') GROUP BY ALL"""

FITTED_TERMS = f"""{_WITH_TERMS}
SELECT term_no, transformed_feature, raw_feature, kind, category, code, fill, center, scale
FROM terms"""

PREPROCESS_FIT = f"SELECT * EXCLUDE (category, code) FROM ({FITTED_TERMS})"

DESIGN_MATRIX = f"""{_WITH_TERMS}
SELECT encounter_id, term_no, transformed_feature, x AS value
FROM {term_values_sql("new_stays", "terms")} WHERE kind IN ('numeric', 'indicator') OR x = 1"""

FOLD_PREPROCESS_STATS = f"""{SHARED_CTES},
assigned AS (
    SELECT encounter_id, min(fold) AS own_fold
    FROM logged_scores SEMI JOIN training USING (encounter_id) GROUP BY ALL),
other_folds AS (
    SELECT fold, variable AS raw_feature, value
    FROM {cells("training")} JOIN variables USING (variable) JOIN assigned USING (encounter_id)
        JOIN (SELECT DISTINCT own_fold AS fold FROM assigned) ON fold <> own_fold
    WHERE role = 'numeric')
SELECT fold, raw_feature, count(value) AS n_nonmissing, count(*) - count(value) AS n_missing, fill,
    avg(coalesce(value, fill)) AS center,
    if(min(value) = max(value), 1, stddev_pop(coalesce(value, fill))) AS scale
FROM other_folds
    JOIN (SELECT fold, raw_feature, quantile_cont(value, 0.5) AS fill FROM other_folds GROUP BY ALL)
    USING (fold, raw_feature)
GROUP BY fold, raw_feature, fill"""
