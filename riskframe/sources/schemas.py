"""Column types of the ICU tables, used to read CSV without schema inference."""

from itertools import product

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_ID_COLUMNS = "encounter_id patient_id hospital_id icu_id"
_STRING_COLUMNS = """
    ethnicity gender hospital_admit_source icu_admit_source icu_stay_type icu_type
    apache_3j_bodysystem apache_2_bodysystem
"""
_ADMISSION_COLUMNS = """
    age bmi height weight pre_icu_los_days elective_surgery readmission_status
    apache_2_diagnosis apache_3j_diagnosis apache_post_operative
    apache_4a_hospital_death_prob apache_4a_icu_death_prob
    cirrhosis copd diabetes_mellitus heart_failure hepatic_failure immunosuppression leukemia
    metastatic_tumor
"""
# Inputs to the APACHE score, stored as NAME_apache.
_APACHE_INPUTS = """
    albumin arf bilirubin bun creatinine fio2 gcs_eyes gcs_motor gcs_unable gcs_verbal glucose
    heart_rate hematocrit icp intubated map paco2 pao2 ph resprate sodium temp urineoutput
    ventilated wbc
"""
# Vitals and labs, stored as the max and min over the first day and first hour, e.g. d1_NAME_max.
_READINGS = """
    diasbp diasbp_invasive diasbp_noninvasive mbp mbp_invasive mbp_noninvasive
    sysbp sysbp_invasive sysbp_noninvasive heartrate resprate spo2 temp
    albumin bilirubin bun calcium creatinine glucose hco3 hemoglobin hematocrit inr lactate
    platelets potassium sodium wbc arterial_pco2 arterial_ph arterial_po2 pao2fio2ratio
"""

_MEASUREMENT_COLUMNS = [
    *_ADMISSION_COLUMNS.split(),
    *(f"{name}_apache" for name in _APACHE_INPUTS.split()),
    *map("_".join, product(("d1", "h1"), _READINGS.split(), ("max", "min"))),
]

# Columns are matched by name, so a file may reorder, omit or add columns.
STAY_TYPES = StructType(
    [
        *(StructField(name, LongType()) for name in _ID_COLUMNS.split()),
        StructField("hospital_death", IntegerType()),
        *(StructField(name, StringType()) for name in _STRING_COLUMNS.split()),
        *(StructField(name, DoubleType()) for name in _MEASUREMENT_COLUMNS),
    ]
)
