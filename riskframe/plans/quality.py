"""Data quality job: find stays with invalid values and summarise the findings by hospital."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import inline, lit

from riskframe.operators.quality import (
    STANDARD_RULES,
    QualityRules,
    feature_quartiles,
    findings_by_site,
    run_quality_checks,
)
from riskframe.roles import require_columns
from riskframe.session import checkpoint
from riskframe.sources.inputs import UNLABELED_ENCOUNTERS, ENCOUNTERS, InputTables
from riskframe.sources.run_folder import QUALITY, RunFolder


def run_quality_check(
    inputs: InputTables, output_dir: str, rules: QualityRules = STANDARD_RULES
) -> DataFrame:
    """Validate labelled and unlabelled stays, and write the findings and per-hospital counts.

    Stays are not filtered by the cohort rules, but the cohort's quartiles set the outlier
    thresholds for both tables. Returns the written findings.
    """
    roles = inputs.roles
    sources = {ENCOUNTERS: inputs.stays, UNLABELED_ENCOUNTERS: inputs.new_stays}
    for source, stays in sources.items():
        require_columns(stays, [roles.site], source)
    quartiles = feature_quartiles(inputs.cohort, roles)

    def check_source(source: str) -> DataFrame:
        checks = rules.checks(sources[source], quartiles, roles)
        return run_quality_checks(sources[source], checks, roles).withColumn(
            "source", lit(source)
        )

    checked_df = checkpoint(reduce(DataFrame.union, map(check_source, sources)))
    tables = {
        "findings": checked_df.select("source", roles.key, inline("findings")),
        "findings_by_hospital": findings_by_site(checked_df, ["source"], roles),
    }
    return RunFolder(inputs.spark, output_dir).write(QUALITY, tables)["findings"]
