"""Locate and read a study's input tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from riskframe.models.model import Model
from riskframe.operators.cohort import (
    DEFAULT_RULES,
    CohortRules,
    filter_labelled,
    select_cohort,
)
from riskframe.roles import ICU_ROLES, MODEL, TEXT, ColumnRoles, require_columns
from riskframe.sources import storage
from riskframe.sources.model_store import load_models
from riskframe.sources.schemas import STAY_TYPES
from riskframe.sources.score_files import read_scores
from riskframe.sources.tables import CATALOG_PREFIX, is_csv, read_table

ENCOUNTERS = "encounters"
UNLABELED_ENCOUNTERS = "unlabeled_encounters"
OUTPUT_TEMPLATE = "output_template"
ENCOUNTER_LINES = "encounter_lines"
SCORES = "logged_scores"
PREDICTIONS = "delivered_predictions"
MODELS = "saved_models"
TABLES = (
    ENCOUNTERS,
    UNLABELED_ENCOUNTERS,
    OUTPUT_TEMPLATE,
    ENCOUNTER_LINES,
    SCORES,
    PREDICTIONS,
    MODELS,
)


@dataclass(frozen=True)
class InputTables:
    """A study's input tables, loaded on demand.

    Each table is resolved from ``locations``, or else as ``NAME.parquet`` or ``NAME.csv`` in
    ``folder``. ``stay_schema`` applies to stays read from CSV. If set, ``finished`` lists the
    models with complete results, and only those are read.
    """

    spark: SparkSession
    folder: str | None = None
    locations: Mapping[str, str] = field(default_factory=dict)
    roles: ColumnRoles = ICU_ROLES
    rules: CohortRules = DEFAULT_RULES
    stay_schema: StructType = field(default_factory=lambda: STAY_TYPES)
    finished: Sequence[str] | None = None

    def find(self, table: str) -> str | None:
        """Return the location of ``table``, or None if it is not found."""
        if table in self.locations:
            paths = [self.locations[table]]
            if paths[0].startswith(CATALOG_PREFIX):
                return paths[0]
        else:
            paths = [
                f"{self.folder}/{table}.{ext}"
                for ext in ("parquet", "csv")
                if self.folder
            ]
        return next((path for path in paths if storage.exists(self.spark, path)), None)

    def location(self, table: str) -> str:
        location = self.find(table)
        if location is None:
            raise FileNotFoundError(
                f"No table {table} at {self.locations.get(table, self.folder)}"
            )
        return location

    def _keyed(self, table: str, schema: StructType) -> DataFrame:
        df = read_table(self.spark, self.location(table), schema)
        require_columns(df, [self.roles.key], table)
        return df

    @cached_property
    def stays(self) -> DataFrame:
        """The raw stays, including the outcome label."""
        return self._keyed(ENCOUNTERS, self.stay_schema)

    @property
    def cohort(self) -> DataFrame:
        return select_cohort(self.stays, self.rules, self.roles)

    @property
    def training_rows(self) -> DataFrame:
        require_columns(self.stays, [self.roles.label], ENCOUNTERS)
        return filter_labelled(self.cohort, self.roles)

    @cached_property
    def new_stays(self) -> DataFrame:
        """The stays to score. CSV columns not in the schema are typed from the training table."""
        schema = StructType(list(self.stay_schema))
        if is_csv(self.spark, self.location(UNLABELED_ENCOUNTERS)) and self.find(
            ENCOUNTERS
        ):
            for name, kind in self.roles.features(self.stays).kinds.items():
                if name not in schema.names:
                    schema.add(name, StringType() if kind == TEXT else DoubleType())
        return self._keyed(UNLABELED_ENCOUNTERS, schema)

    @cached_property
    def template(self) -> DataFrame:
        """The keys that a prediction file must contain."""
        return self._keyed(OUTPUT_TEMPLATE, self.stay_schema).select(self.roles.key)

    @property
    def lines(self) -> DataFrame:
        """Raw CSV lines, with columns ``file_name``, ``line_no`` (1-based) and ``line``."""
        return read_table(self.spark, self.location(ENCOUNTER_LINES))

    @property
    def predictions(self) -> DataFrame:
        """The prediction files to validate, identified by the ``model`` column."""
        schema = StructType().add(MODEL, StringType()).add(self.roles.key, LongType())
        schema.add(self.roles.label, DoubleType())
        return read_table(self.spark, self.location(PREDICTIONS), schema)

    def _usable(self, names: Sequence[str]) -> Sequence[str]:
        if self.finished is None:
            return names
        unfinished = [name for name in names if name not in self.finished]
        if unfinished or not self.finished:
            raise ValueError(
                f"No finished training for: {', '.join(unfinished) or 'any model'}"
            )
        return names or self.finished

    def scores(self, models: Sequence[str] = ()) -> DataFrame:
        """Read the out-of-fold scores of the named models (all by default)."""
        return read_scores(
            self.spark, self.location(SCORES), self._usable(models), self.roles
        )

    def models(self, names: Sequence[str] = ()) -> list[Model]:
        """Load the named saved models (all by default)."""
        return load_models(self.spark, self.location(MODELS), self._usable(names))

    def model(self, name: str | None = None) -> Model:
        """Load a single saved model. ``name`` is optional if there is only one."""
        models = self.models([name] if name else ())
        if len(models) != 1:
            names = ", ".join(model.name for model in models)
            raise ValueError(f"Name one of the saved models: {names}")
        return models[0]
