"""Column role definitions: key, label, existing risk score or feature."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

# Columns of every score table, besides the row key.
MODEL = "model"
FOLD = "fold"
OBSERVED = "observed_hospital_death"
PREDICTED = "predicted_mortality_probability"

NUMERIC = "numeric"
TEXT = "text"
CODE = "code"

# Site and diagnosis identifiers are stored as numbers but are categorical.
SITE_AND_DIAGNOSIS_CODES = (
    "hospital_id",
    "icu_id",
    "apache_2_diagnosis",
    "apache_3j_diagnosis",
)


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns required by a job or model."""


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str = "the table"
) -> None:
    """Raise :class:`MissingColumnsError` listing any ``columns`` missing from ``df``."""
    available = set(df.columns)
    missing = [name for name in columns if name not in available]
    if missing:
        raise MissingColumnsError(
            f"Columns absent from {table_name}: {', '.join(missing)}"
        )


@dataclass(frozen=True)
class Features:
    """Model inputs in table order, each with its kind: numeric, text or code."""

    kinds: Mapping[str, str]

    @property
    def names(self) -> list[str]:
        return list(self.kinds)

    @property
    def numbers(self) -> list[str]:
        """Features stored as numbers, whether measurements or codes."""
        return self.of_kind(NUMERIC, CODE)

    @property
    def categorical(self) -> list[str]:
        return self.of_kind(TEXT, CODE)

    def of_kind(self, *kinds: str) -> list[str]:
        return [name for name, kind in self.kinds.items() if kind in kinds]


@dataclass(frozen=True)
class ColumnRoles:
    """Names of the columns with a special role; every other column is a feature."""

    key: str = "encounter_id"
    patient: str = "patient_id"
    label: str = "hospital_death"
    age: str = "age"
    days_before_unit: str = "pre_icu_los_days"
    site: str = "hospital_id"
    benchmark: str = "apache_4a_hospital_death_prob"
    other_risk_scores: tuple[str, ...] = ("apache_4a_icu_death_prob",)
    codes: tuple[str, ...] = SITE_AND_DIAGNOSIS_CODES

    @property
    def never_features(self) -> tuple[str, ...]:
        """Columns that would leak the outcome or identify the stay."""
        return (
            self.label,
            self.key,
            self.patient,
            self.benchmark,
            *self.other_risk_scores,
        )

    def features(self, stays_df: DataFrame, excluded: Iterable[str] = ()) -> Features:
        """Infer features from the schema, omitting ``excluded`` columns, which must all exist."""
        excluded = tuple(excluded)
        require_columns(stays_df, excluded)
        non_feature_columns = {*self.never_features, *excluded}
        kinds = {}
        for field in stays_df.schema:
            if field.name in non_feature_columns:
                continue
            if not isinstance(field.dataType, (NumericType, BooleanType)):
                kinds[field.name] = TEXT
            else:
                kinds[field.name] = CODE if field.name in self.codes else NUMERIC
        return Features(kinds)


ICU_ROLES = ColumnRoles()
