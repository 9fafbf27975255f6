import math

import pytest

from riskframe.operators.cohort import (
    CohortRules,
    benchmark_scores,
    cohort_accounting,
    project_features,
    compute_rule_flags,
    select_cohort,
)
from riskframe.roles import ICU_ROLES, ColumnRoles
from riskframe.session import create_small_dataframe

SCHEMA = "encounter_id long, patient_id long, age double, pre_icu_los_days double"
# Synthetic stays: a patient who turns 18, nulls and NaNs, null patient IDs and a duplicate row.
STAYS = [
    (1, 1, 17.0, 1.0),
    (3, 1, 19.0, 1.0),
    (2, 1, 18.0, 0.1),
    (4, 2, None, 4 / 24),
    (4, 2, None, 4 / 24),
    (5, 3, math.nan, math.nan),
    (7, None, 50.0, 1.0),
    (6, None, 60.0, None),
    (8, 4, 3.0, 1.0),
]


@pytest.fixture(scope="module")
def few(spark):
    return create_small_dataframe(spark, STAYS, SCHEMA)


def keys(df):
    return sorted(row[0] for row in df.collect())


@pytest.mark.parametrize(
    ("rules", "expected"),
    [
        (CohortRules(), [2, 4, 5, 6]),
        (CohortRules(adults_only=False), [1, 4, 5, 6, 8]),
        (CohortRules(first_stay_only=False), [2, 3, 4, 5, 6, 7]),
        (CohortRules(require_min_stay=True), [4]),
        (CohortRules(require_min_stay=True, min_stay_hours=1), [2, 4]),
    ],
)
def test_rules_apply_in_order(few, rules, expected):
    assert keys(select_cohort(few, rules)) == expected


def test_rule_is_skipped_when_column_is_missing(few):
    assert keys(select_cohort(few.drop("age"))) == [1, 4, 5, 6, 8]


def test_supports_custom_column_names(few):
    roles = ColumnRoles(key="visit", patient="person", age="years")
    renamed_df = few.toDF("visit", "person", "years", "days")
    assert keys(select_cohort(renamed_df, roles=roles)) == [2, 4, 5, 6]


def test_rule_flags_match_cohort_selection(few):
    flags = compute_rule_flags(few).toPandas().set_index("encounter_id").sort_index()
    assert list(flags.index) == list(range(1, 9))
    assert list(flags.index[flags.in_cohort]) == [2, 4, 5, 6]
    assert list(flags.index[flags.is_first_record]) == [1, 4, 5, 6, 8]
    assert list(flags.index[flags.in_strict_cohort]) == [4]


def test_accounting_reflects_configured_rules(few):
    counts = dict(cohort_accounting(few, CohortRules(require_min_stay=True)).collect())
    assert counts == {
        "raw_training_rows": "9",
        "known_pediatric_rows_age_lt_18_excluded": "2",
        "missing_age_rows_retained": "3",
        "unique_patient_id_count": "4",
        "final_modeling_rows": "1",
        "under_4_hour_icu_los_filter_applied": "yes",
    }


def test_projection_drops_leakage_and_excluded_columns(stays):
    dropped_columns = set(stays.columns) - set(
        project_features(stays, ["noise"]).columns
    )
    assert dropped_columns == {"patient_id", ICU_ROLES.benchmark, "noise"}
    with pytest.raises(ValueError, match="no_such_column"):
        project_features(stays, ["no_such_column"])


def test_benchmark_keeps_only_valid_probabilities_and_labels(spark):
    risks = [0.0, 1.0, -1.0, 12.0, math.nan, None]
    records = [(key, 1, risk) for key, risk in enumerate(risks)] + [
        (8, None, 0.5),
        (9, 2, 0.5),
    ]
    cohort_df = create_small_dataframe(
        spark,
        records,
        f"encounter_id long, hospital_death int, {ICU_ROLES.benchmark} double",
    )
    assert keys(benchmark_scores(cohort_df).select("encounter_id")) == [0, 1]
