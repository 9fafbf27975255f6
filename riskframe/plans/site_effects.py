"""Site effects job: estimate how each hospital's mortality deviates from model predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.operators.scoring import score_log_odds
from riskframe.roles import require_columns
from riskframe.sources.inputs import ENCOUNTERS, InputTables
from riskframe.sources.run_folder import SITES, RunFolder, format_report
from riskframe.training.group_effects import fit_group_effects

DIAGNOSIS = "apache_3j_diagnosis"


def run_site_effects(
    inputs: InputTables,
    output_dir: str,
    model_name: str | None = None,
    diagnosis_col: str = DIAGNOSIS,
) -> DataFrame:
    """Fit and write hospital, diagnosis and interaction effects on a saved model's log-odds.

    The effects are fitted jointly, so hospital effects are adjusted for diagnosis mix, and small
    groups are shrunk towards zero. Returns the written table.
    """
    levels = {"hospital": inputs.roles.site, "diagnosis": diagnosis_col}
    require_columns(inputs.stays, levels.values(), ENCOUNTERS)
    passthrough_cols = [inputs.roles.key, inputs.roles.label, *levels.values()]
    scored_df = score_log_odds(
        inputs.training_rows, inputs.model(model_name), passthrough_cols
    )
    effects = fit_group_effects(scored_df, col("log_odds"), levels, roles=inputs.roles)
    tables = {"effects": format_report(effects, "level", *levels.values())}
    return RunFolder(inputs.spark, output_dir).write(SITES, tables)["effects"]
