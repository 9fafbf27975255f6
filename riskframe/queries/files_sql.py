"""DuckDB SQL equivalents of the CSV round-trip queries."""

CSV_ROUNDTRIP = """
SELECT list_filter(
    [COLUMNS(*)],
    lambda v: v::VARCHAR NOT IN ('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', 'NULL', 'null', 'None'))[1]
FROM encounters"""

SCORE_FILES_SCAN = """
SELECT model, encounter_id, fold, observed_hospital_death,
    if(isnan(predicted_mortality_probability), NULL, predicted_mortality_probability)
        AS predicted_mortality_probability
FROM logged_scores WHERE model IN ('prior_elastic_net', 'prior_forest', 'prior_boosted')"""
