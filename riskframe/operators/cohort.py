"""Cohort selection: filter and deduplicate the stays included in a study."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    when,
)

from riskframe.functions.columns import as_nullable_double, quoted
from riskframe.operators.ordering import select_first_per_group
from riskframe.roles import ICU_ROLES, MODEL, OBSERVED, PREDICTED, ColumnRoles

ADULT_AGE = 18


@dataclass(frozen=True)
class CohortRules:
    """Inclusion rules, applied in field order so that a patient's first *adult* stay is kept.

    ``require_min_stay`` is off by default: the table records pre-ICU time, not ICU length of stay.
    """

    adults_only: bool = True
    first_stay_only: bool = True
    require_min_stay: bool = False
    min_stay_hours: float = 4.0


DEFAULT_RULES = CohortRules()


def _is_adult(roles: ColumnRoles) -> Column:
    return coalesce(expr(as_nullable_double(roles.age)) >= ADULT_AGE, lit(True))


def _meets_min_stay(min_hours: float, roles: ColumnRoles) -> Column:
    return coalesce(
        expr(as_nullable_double(roles.days_before_unit)) >= min_hours / 24, lit(False)
    )


def filter_adult_stays(stays: DataFrame, roles: ColumnRoles = ICU_ROLES) -> DataFrame:
    """Drop stays with an age below ``ADULT_AGE``; stays with a missing age are kept."""
    return stays.filter(_is_adult(roles))


def select_first_stays(stays: DataFrame, roles: ColumnRoles = ICU_ROLES) -> DataFrame:
    """Keep one row for each patient's earliest stay; null patient IDs form a single group."""
    return select_first_per_group(stays, roles.patient, roles.key)


def filter_by_min_stay(
    stays: DataFrame, min_hours: float = 4.0, roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Keep stays with a known pre-ICU length of stay of at least ``min_hours``."""
    return stays.filter(_meets_min_stay(min_hours, roles))


def deduplicate_stays(stays: DataFrame, roles: ColumnRoles = ICU_ROLES) -> DataFrame:
    """Keep one row per stay key."""
    return select_first_per_group(stays, roles.key, roles.key)


def select_cohort(
    stays: DataFrame,
    rules: CohortRules = DEFAULT_RULES,
    roles: ColumnRoles = ICU_ROLES,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply each enabled rule whose column exists, and deduplicate the stays.

    If rows with the same key differ, the first when ordered by ``tiebreak_cols`` is kept.
    """
    if rules.adults_only and roles.age in stays.columns:
        stays = filter_adult_stays(stays, roles)
    by_patient = rules.first_stay_only and roles.patient in stays.columns
    stays = select_first_per_group(
        stays, roles.patient if by_patient else roles.key, roles.key, *tiebreak_cols
    )
    if rules.require_min_stay and roles.days_before_unit in stays.columns:
        stays = filter_by_min_stay(stays, rules.min_stay_hours, roles)
    return stays


def filter_labelled(cohort: DataFrame, roles: ColumnRoles = ICU_ROLES) -> DataFrame:
    """Keep stays usable for training: those with a label of 0 or 1."""
    return cohort.filter(col(roles.label).isin(0, 1))


def project_features(
    cohort: DataFrame, excluded: Iterable[str] = (), roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Select the key, label and features, omitting target-leakage and ``excluded`` columns."""
    columns = [roles.key, roles.label, *roles.features(cohort, excluded).names]
    return cohort.selectExpr(*map(quoted, columns))


def benchmark_scores(
    cohort: DataFrame, extra_cols: Sequence[str] = (), roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Return the clinical benchmark risk as a score table, dropping values outside [0, 1]."""
    valid_stays = filter_labelled(cohort, roles).filter(
        col(roles.benchmark).between(0, 1)
    )
    return valid_stays.select(
        lit(roles.benchmark).alias(MODEL),
        roles.key,
        *extra_cols,
        col(roles.label).cast("int").alias(OBSERVED),
        col(roles.benchmark).cast("double").alias(PREDICTED),
    )


def compute_rule_flags(
    stays: DataFrame, min_stay_hours: float = 4.0, roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Return a boolean flag per cohort rule for every distinct stay.

    First stays are found by aggregation and joined back on the stay key rather than the patient,
    which avoids join skew from a placeholder patient ID with many stays.
    """
    key = col(roles.key)
    is_adult = col("is_adult")
    flagged = stays.select(
        roles.key,
        roles.patient,
        _is_adult(roles).alias("is_adult"),
        _meets_min_stay(min_stay_hours, roles).alias("meets_min_stay"),
    )
    first_stays = (
        flagged.groupBy(roles.patient)
        .agg(F.min(key).alias("first"), F.min(when(is_adult, key)).alias("first_adult"))
        .select(
            explode(array_compact(array_distinct(array("first", "first_adult")))).alias(
                roles.key
            ),
            "first",
            "first_adult",
        )
    )
    in_cohort = key.eqNullSafe(col("first_adult"))
    return (
        flagged.distinct()
        .join(first_stays, roles.key, "left")
        .select(
            roles.key,
            roles.patient,
            is_adult,
            key.eqNullSafe(col("first")).alias("is_first_record"),
            "meets_min_stay",
            in_cohort.alias("in_cohort"),
            (in_cohort & col("meets_min_stay")).alias("in_strict_cohort"),
        )
    )


def _aggregate_measures(df: DataFrame, **measures: Column) -> DataFrame:
    aggregated = df.agg(
        *(value.cast("string").alias(name) for name, value in measures.items())
    )
    return aggregated.unpivot([], list(measures), "measure", "value")


def cohort_accounting(
    stays: DataFrame, rules: CohortRules = DEFAULT_RULES, roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Report attrition counts from the raw table, including duplicates, to the final cohort."""
    null_long = lit(None).cast("long")
    age = (
        expr(as_nullable_double(roles.age)) if roles.age in stays.columns else null_long
    )
    patient_count = (
        count_distinct(roles.patient) if roles.patient in stays.columns else null_long
    )
    stay_rule_applied = (
        rules.require_min_stay and roles.days_before_unit in stays.columns
    )
    raw_measures = _aggregate_measures(
        stays,
        raw_training_rows=count("*"),
        known_pediatric_rows_age_lt_18_excluded=count_if(age < ADULT_AGE),
        missing_age_rows_retained=count_if(age.isNull()),
        unique_patient_id_count=patient_count,
    )
    cohort_measures = _aggregate_measures(
        select_cohort(stays, rules, roles),
        final_modeling_rows=count("*"),
        under_4_hour_icu_los_filter_applied=lit("yes" if stay_rule_applied else "no"),
    )
    return raw_measures.unionByName(cohort_measures)
