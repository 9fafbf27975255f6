"""Read and write out-of-fold scores as CSV partitioned by model (``model=NAME``)."""

from __future__ import annotations

import re
from collections.abc import Container, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskframe.functions.columns import quoted
from riskframe.roles import (
    FOLD,
    ICU_ROLES,
    MODEL,
    OBSERVED,
    PREDICTED,
    ColumnRoles,
    require_columns,
)
from riskframe.sources import storage
from riskframe.sources.tables import (
    CATALOG_PREFIX,
    is_csv,
    read_table,
    write_csv,
    create_output_csv_reader,
)

_FOLDER_PREFIX = f"{MODEL}="


def score_schema(roles: ColumnRoles = ICU_ROLES) -> StructType:
    """Return the schema of a score table."""
    return StructType.fromDDL(
        f"{MODEL} string, {quoted(roles.key)} bigint, {FOLD} int,"
        f" {OBSERVED} int, {PREDICTED} double"
    )


def model_folder(location: str, model: str) -> str:
    """Return a model's partition path, with Spark-style escaping of the partition value."""
    escaped = re.sub(
        r"(?a)[^\w.\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", model
    )
    return f"{location}/{_FOLDER_PREFIX}{escaped}"


def write_score_files(
    scores: DataFrame, location: str, roles: ColumnRoles = ICU_ROLES
) -> None:
    """Write scores partitioned by model, overwriting the entire dataset."""
    write_csv(scores.select(*score_schema(roles).names), location, [MODEL])


def _has_score_files(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is CSV partitioned by model, or a committed empty dataset."""
    if is_csv(spark, location):
        return bool(storage.list_subfolders(spark, location, _FOLDER_PREFIX))
    is_dataset = not location.startswith(CATALOG_PREFIX) and storage.is_complete(
        spark, location
    )
    return is_dataset and storage.find_first_data_file(spark, location) is None


def _list_model_folders(spark: SparkSession, location: str) -> dict[str, str]:
    names = storage.list_subfolders(spark, location, _FOLDER_PREFIX)
    return {
        unquote(name.removeprefix(_FOLDER_PREFIX)): f"{location}/{name}"
        for name in names
    }


def _require_models(
    models: Sequence[str], available: Container[str], location: str
) -> None:
    missing = [name for name in models if name not in available]
    if missing:
        raise ValueError(f"No scores at {location} for: {', '.join(missing)}")


def read_scores(
    spark: SparkSession,
    location: str,
    models: Sequence[str] = (),
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Read score files or any other score table, by default for all models.

    If ``models`` is given, only their partitions are read, and a model without scores raises
    ``ValueError``.
    """
    schema = score_schema(roles)
    if not models:
        return read_table(spark, location, schema)
    if _has_score_files(spark, location):
        folders = _list_model_folders(spark, location)
        _require_models(models, folders, location)
        reader = create_output_csv_reader(spark, schema).options(
            basePath=location, multiLine=False
        )
        return reader.csv([folders[name] for name in dict.fromkeys(models)])
    scores = read_table(spark, location, schema)
    require_columns(scores, [MODEL], location)
    scores = scores.filter(col(MODEL).isin(list(models)))
    available = {name for (name,) in scores.select(MODEL).distinct().collect()}
    _require_models(models, available, location)
    return scores
