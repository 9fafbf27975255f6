"""Data quality checks for inconsistent, invalid and extreme values in stays.

All checks run in a single projection that keeps only each stay's findings. Columns are never
unpivoted, and stays are deduplicated afterwards, so only the findings are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, size, struct, transform

from riskframe.functions.columns import (
    array_of,
    double_literal,
    as_nullable_double,
    texts,
)
from riskframe.operators.cohort import deduplicate_stays
from riskframe.operators.profile import continuous_summary
from riskframe.roles import ICU_ROLES, NUMERIC, ColumnRoles

# Features that can only be 0 or 1.
FLAGS = (
    "elective_surgery",
    "readmission_status",
    "apache_post_operative",
    "arf_apache",
    "gcs_unable_apache",
    "intubated_apache",
    "ventilated_apache",
    "cirrhosis",
    "copd",
    "diabetes_mellitus",
    "heart_failure",
    "hepatic_failure",
    "immunosuppression",
    "leukemia",
    "metastatic_tumor",
)
# Floating-point tolerance, so a value exactly on an outlier fence is not flagged.
FENCE_MARGIN = 1e-9

Quartiles = Mapping[str, tuple[float | None, float | None]]


class Check(NamedTuple):
    """A rule for one column, with the SQL condition that identifies a violation."""

    rule: str
    column: str
    broken: str


@dataclass(frozen=True)
class QualityRules:
    """Quality check settings: binary ``flags``, hour and day column prefixes, and outlier fence.

    An extreme value lies more than ``fence`` interquartile ranges below Q1 or above Q3.
    """

    flags: Sequence[str] = FLAGS
    hour_prefix: str = "h1_"
    day_prefix: str = "d1_"
    fence: float = 10.0

    def _contradictions(self, columns: Sequence[str]) -> Iterator[Check]:
        for name in columns:
            is_min = name.endswith("_min")
            is_max = name.endswith("_max")
            max_column = name.removesuffix("_min") + "_max"
            if is_min and max_column in columns:
                yield Check(
                    "min_above_max",
                    name,
                    f"{as_nullable_double(name)} > {as_nullable_double(max_column)}",
                )
            day_column = self.day_prefix + name.removeprefix(self.hour_prefix)
            if (
                name.startswith(self.hour_prefix)
                and (is_min or is_max)
                and day_column in columns
            ):
                out_of_range = f"{as_nullable_double(name)} {'<' if is_min else '>'} {as_nullable_double(day_column)}"
                yield Check("hour_outside_day", name, out_of_range)

    def _ranges(self, quartiles: Quartiles, roles: ColumnRoles) -> Iterator[Check]:
        for name in (*self.flags, roles.label):
            yield Check(
                "not_binary", name, f"{as_nullable_double(name)} NOT IN (0D, 1D)"
            )
        for name in (roles.benchmark, *roles.other_risk_scores):
            yield Check(
                "not_probability",
                name,
                f"{as_nullable_double(name)} < 0 OR {as_nullable_double(name)} > 1",
            )
        for name, (q1, q3) in quartiles.items():
            yield Check("negative", name, f"{as_nullable_double(name)} < 0")
            if q1 != q3:
                max_distance = double_literal(self.fence * (q3 - q1) + FENCE_MARGIN)
                below = f"{double_literal(q1)} - {as_nullable_double(name)} > {max_distance}"
                above = f"{as_nullable_double(name)} - {double_literal(q3)} > {max_distance}"
                yield Check("extreme", name, f"{below} OR {above}")

    def checks(
        self, stays: DataFrame, quartiles: Quartiles, roles: ColumnRoles = ICU_ROLES
    ) -> list[Check]:
        """Return the checks for columns in ``stays``; ``quartiles`` lists the numeric features."""
        numeric_columns = [name for name in stays.columns if name in quartiles]
        checks = (
            *self._contradictions(numeric_columns),
            *self._ranges(quartiles, roles),
        )
        available_columns = set(stays.columns)
        return [check for check in checks if check.column in available_columns]


STANDARD_RULES = QualityRules()


def feature_quartiles(cohort: DataFrame, roles: ColumnRoles = ICU_ROLES) -> Quartiles:
    """Return the exact Q1 and Q3 of each numeric feature; both are None if it has no values."""
    summary = continuous_summary(cohort, roles.features(cohort).of_kind(NUMERIC))
    return {
        name: (q1, q3) for name, q1, q3 in summary["variable", "q1", "q3"].collect()
    }


def run_quality_checks(
    stays: DataFrame, checks: Sequence[Check], roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Run ``checks`` and return the key, site and ``findings`` of each deduplicated stay.

    Each finding is a struct of ``rule``, ``column_name`` and ``value``. A missing value on either
    side of a comparison is not a violation.
    """
    value_exprs = (
        f"IF({check.broken}, {as_nullable_double(check.column)}, NULL)"
        for check in checks
    )
    values = expr(array_of(value_exprs, "DOUBLE")).alias("values")
    failed_indices = expr(
        "array_compact(transform(values, (value, i) -> IF(value IS NULL, NULL, i)))"
    )
    fields = {
        "rule": texts(check.rule for check in checks),
        "column_name": texts(check.column for check in checks),
        "value": col("values"),
    }
    findings = transform(
        failed_indices,
        lambda i: struct(*(array[i].alias(name) for name, array in fields.items())),
    )
    checked = stays.select(roles.key, roles.site, values)
    return deduplicate_stays(
        checked.select(roles.key, roles.site, findings.alias("findings")), roles
    )


def findings_by_site(
    check_results: DataFrame, groups: Sequence[str], roles: ColumnRoles = ICU_ROLES
) -> DataFrame:
    """Count total stays and stays with findings per group and site, including null sites."""
    return check_results.groupBy(*groups, roles.site).agg(
        count("*").alias("n_stays"),
        count_if(size("findings") > 0).alias("n_with_finding"),
    )
