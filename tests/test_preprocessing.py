import math

import numpy as np
import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression

from riskframe.ml import Preprocessor
from riskframe.operators import preprocessing
from riskframe.roles import ICU_ROLES
from riskframe.session import create_small_dataframe
from tests import brute_force

SCHEMA = (
    "encounter_id long, x double, full double, empty double, unit string, icu_id double"
)
TRAIN_ROWS = [
    (1, 1.0, 5.0, None, "b", 850.01),
    (2, 2.0, 5.0, None, "a", 850.01),
    (3, 3.0, 5.0, math.nan, None, 40.0),
    (4, 4.0, 5.0, None, "B", 40.0),
    (5, math.nan, 5.0, None, "missing", 12_000_000.0),
]
UNSEEN_ROWS = [
    (10, None, None, 3.0, "unseen", math.nan),
    (11, 9.0, 6.0, None, None, 7.0),
]


@pytest.fixture(scope="module")
def tables(spark):
    train_df = create_small_dataframe(spark, TRAIN_ROWS, SCHEMA)
    return (
        create_small_dataframe(spark, UNSEEN_ROWS, SCHEMA),
        train_df,
        ICU_ROLES.features(train_df),
    )


@pytest.fixture(scope="module")
def terms(tables):
    return preprocessing.fit_terms(*tables[1:]).checkpoint()


def test_terms_are_ordered_named_and_scaled(terms):
    fitted = {row.transformed_feature: row for row in sorted(terms.collect())}
    assert list(fitted) == [
        *("x", "full", "missingindicator_x", "missingindicator_empty"),
        *("unit_B", "unit_a", "unit_b", "unit_missing"),
        *("icu_id_40", "icu_id_850.01", "icu_id_12000000"),
    ]
    assert fitted["x"][-3:] == (2.5, 2.5, 1.0)
    assert fitted["full"][-3:] == (5.0, 5.0, 1.0)
    assert fitted["missingindicator_x"][-2:] == pytest.approx((0.2, 0.4))
    assert fitted["missingindicator_empty"][-2:] == (1.0, 1.0)
    assert fitted["icu_id_850.01"].fill == 40.0


@pytest.mark.parametrize("broadcast_limit", [1_000, 0], ids=["broadcast", "shuffle"])
def test_design_matrix_ignores_unseen_categories(
    tables, terms, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(preprocessing, "BROADCAST_CATEGORIES", broadcast_limit)
    unseen_df, _, features = tables
    cells = preprocessing.design_matrix(unseen_df, terms, features).collect()
    values = {(row.encounter_id, row.transformed_feature): row.value for row in cells}
    assert len(cells) == 2 * 4 + 2
    assert (values[10, "x"], values[11, "x"], values[11, "full"]) == (0.0, 6.5, 1.0)
    assert values[10, "icu_id_40"] == values[11, "unit_missing"] == 1.0


def test_missing_indicator_is_null_for_a_feature_fully_observed_in_training(tables):
    imputed = sorted(preprocessing.impute_numeric(*tables).collect())
    assert imputed == [
        (10, "full", 5, None),
        (10, "x", 2.5, 1),
        (11, "full", 6, None),
        (11, "x", 9, 0),
    ]


def test_categories_are_imputed_and_encoded(tables):
    imputed = sorted(preprocessing.impute_categories(*tables).collect())
    assert imputed == [(10, "unseen", 40.0), (11, "missing", 7.0)]
    assert sorted(preprocessing.one_hot(*tables).collect()) == [
        (10, "icu_id", 3, 0),
        (10, "unit", 4, None),
        (11, "icu_id", 3, None),
        (11, "unit", 4, 3),
    ]


def test_handles_large_nan_and_all_missing_category_codes(spark):
    large_id = 2**53
    schema = (
        "encounter_id long, hospital_id long, icu_id double, apache_2_diagnosis double"
    )
    train = [
        (1, large_id + 1, math.nan, None),
        (2, large_id + 1, 1e21, math.nan),
        (3, large_id, math.nan, None),
    ]
    train = create_small_dataframe(spark, [*train, (4, 10**17, 1e-7, None)], schema)
    unseen_df = create_small_dataframe(
        spark, [(5, None, math.nan, None), (6, large_id, 1e21, 3.0)], schema
    )
    tables = (unseen_df, train, ICU_ROLES.features(train))
    imputed = sorted(preprocessing.impute_categories(*tables).collect())
    assert imputed == [(5, large_id + 1, 1e-7, None), (6, large_id, 1e21, 3.0)]
    encoded = [row[2:] for row in sorted(preprocessing.one_hot(*tables).collect())]
    assert encoded == [(0, None), (3, 1), (2, 0), (0, None), (3, 0), (2, 1)]
    cells = preprocessing.design_matrix(
        unseen_df, preprocessing.fit_terms(*tables[1:]), tables[2]
    )
    assert [row[:3] for row in sorted(cells.collect())] == [
        (5, 1, "hospital_id_9007199254740993"),
        (5, 3, "icu_id_0.0000001"),
        (6, 0, "hospital_id_9007199254740992"),
        (6, 4, "icu_id_1000000000000000000000"),
    ]
    [fitted] = preprocessing.collect_terms(*tables[1:])
    assert [
        (entry.term.kind, entry.term.code, entry.term.fill) for entry in fitted[:3]
    ] == [("code", code, large_id + 1) for code in (large_id, large_id + 1, 10**17)]


@pytest.mark.parametrize(("column", "count"), [("x", 2), ("unit", 4)])
def test_supports_numeric_only_or_categorical_only_features(tables, column, count):
    train_df = tables[1].select(column)
    assert (
        len(preprocessing.collect_terms(train_df, ICU_ROLES.features(train_df))[0])
        == count
    )


def test_exceeding_max_terms_raises(tables, monkeypatch):
    monkeypatch.setattr(preprocessing, "MAX_TERMS", 5)
    with pytest.raises(ValueError, match="More than 5 terms"):
        preprocessing.collect_terms(*tables[1:])


def test_preprocessor_works_in_a_saved_mllib_pipeline(rows, tmp_path):
    stages = [Preprocessor(), LogisticRegression(labelCol=ICU_ROLES.label, maxIter=2)]
    Pipeline(stages=stages).fit(rows).save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    scored = loaded.transform(rows).toPandas()
    expected = brute_force.design_matrix(loaded.stages[0].terms, scored)
    np.testing.assert_allclose(
        [vector.toArray() for vector in scored.features], expected
    )
