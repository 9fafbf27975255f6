"""Define a run's output folder layout and write its report tables."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.session import run_concurrently
from riskframe.sources import storage
from riskframe.sources.tables import write_csv, create_output_csv_reader

PROFILE = "profile"
TRAINING = "training"
EVALUATION = "evaluation"
EXPLANATION = "explanation"
SHAP = "shap"
RECALIBRATION = "recalibration"
QUALITY = "quality"
SITES = "sites"
PROMOTION = "promotion"


def format_report(df: DataFrame, *sort_columns: Column | str) -> DataFrame:
    """Repartition and sort a small table (a row per model, column or term) to write as one file."""
    report_df = df.repartition(1)
    return report_df.sortWithinPartitions(*sort_columns) if sort_columns else report_df


@dataclass(frozen=True)
class RunFolder:
    """Output paths for a run. ``prefix`` separates tuning results from training results."""

    spark: SparkSession
    path: str
    prefix: str = ""

    @property
    def models(self) -> str:
        return f"{self.path}/{self.prefix}models"

    @property
    def scores(self) -> str:
        return f"{self.path}/{self.prefix}oof_scores"

    @property
    def predictions(self) -> str:
        return f"{self.path}/{self.prefix}predictions"

    @property
    def audit_report(self) -> str:
        return f"{self.path}/{self.prefix}audit_report"

    @property
    def _manifests(self) -> str:
        return f"{self.path}/{self.prefix}manifest"

    def finished_models(self) -> list[str] | None:
        """Return the models with complete results from one run, or None if no manifest exists."""
        versions = storage.list_subfolders(self.spark, self._manifests, "v")
        if not versions:
            return None
        return json.loads(
            storage.read_text(self.spark, f"{self._manifests}/{versions[-1]}")
        )

    def _record(self, finished: Iterable[str]) -> None:
        version = len(storage.list_subfolders(self.spark, self._manifests, "v"))
        location = f"{self._manifests}/v{version:08d}.json"
        storage.write_text_atomic(self.spark, location, json.dumps(sorted(finished)))

    @contextmanager
    def replacing(self, models: Sequence[str]) -> Iterator[list[str]]:
        """Remove ``models`` from the manifest until the ``with`` block has written their results.

        Yields the models that the manifest will list once the block succeeds.
        """
        other_models = set(self.finished_models() or ()).difference(models)
        self._record(other_models)
        yield sorted(other_models.union(models))
        self._record(other_models.union(models))

    def table(self, section: str, name: str) -> str:
        return f"{self.path}/{section}/{self.prefix}{name}"

    def record(self, name: str) -> str:
        """Return the path that stores a training table's per-model records."""
        return f"{self.path}/{self.prefix}records/{name}"

    def write(
        self, section: str, tables: Mapping[str, DataFrame | Callable[[], DataFrame]]
    ) -> dict[str, DataFrame]:
        """Write the tables concurrently as CSV with headers, and return them read back from there.

        If building a table triggers Spark jobs, pass a callable so those also run concurrently.
        """

        def write_table(name: str) -> DataFrame:
            df = tables[name] if isinstance(tables[name], DataFrame) else tables[name]()
            write_csv(df, self.table(section, name))
            return create_output_csv_reader(self.spark, df.schema).csv(
                self.table(section, name)
            )

        written_dfs = run_concurrently(
            self.spark, (partial(write_table, name) for name in tables)
        )
        return dict(zip(tables, written_dfs))
