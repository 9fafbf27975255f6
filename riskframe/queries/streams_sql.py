"""DuckDB SQL equivalents of the streaming job outputs after all input is processed."""

from riskframe.queries.cohort_sql import COHORT_SELECT
from riskframe.queries.evaluation_sql import confusion_counts_sql
from riskframe.queries.shared_sql import SHARED_CTES, probabilities_sql

_MODEL_AND_DAY = "model, make_timestamp(epoch_us(scored_at))::DATE AS score_date"

STREAM_COHORT_UPSERT = COHORT_SELECT

STREAM_SCORE_ENCOUNTERS = f"""{SHARED_CTES}
SELECT encounter_id, hospital_id, probability
FROM {probabilities_sql("new_stays")} JOIN new_stays USING (encounter_id)
WHERE model = 'prior_boosted'"""

STREAM_THRESHOLD_MONITOR = f"""{SHARED_CTES}
SELECT *, 100 * (tp + fp) / (tn + fp + fn + tp) AS flagged_high_risk_percent
FROM {confusion_counts_sql(_MODEL_AND_DAY, "0.05, 0.1, 0.2, 0.3, 0.5")}"""
