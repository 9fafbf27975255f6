"""Recalibration job: fit an isotonic calibration map per model and apply it to predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskframe.operators.isotonic import fit_isotonic, recalibrate
from riskframe.operators.metrics import filter_valid_scores
from riskframe.operators.scoring import score_distinct
from riskframe.sources.inputs import InputTables
from riskframe.sources.run_folder import RECALIBRATION, RunFolder


def run_recalibration(
    inputs: InputTables, output_dir: str, model_names: Sequence[str] = ()
) -> DataFrame:
    """Save a calibration map per scored model and write calibrated predictions for new stays.

    The maps are saved as Parquet so :func:`recalibrate` can apply them to future stays without
    the logged scores. Returns the written predictions.
    """
    folder = RunFolder(inputs.spark, output_dir)
    predictions = score_distinct(
        inputs.new_stays, inputs.models(model_names), inputs.roles
    )
    maps_path = folder.table(RECALIBRATION, "maps")
    fit_isotonic(filter_valid_scores(inputs.scores())).write.parquet(
        maps_path, mode="overwrite"
    )
    calibrated_df = recalibrate(predictions, inputs.spark.read.parquet(maps_path))
    return folder.write(RECALIBRATION, {"predictions": calibrated_df})["predictions"]
