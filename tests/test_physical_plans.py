"""Test physical plan properties that matter on a cluster but do not show in small-scale results."""

import re
from types import SimpleNamespace

import pytest

from riskframe.operators.scoring import score
from riskframe.queries import cohort, evaluation, explanation
from riskframe.session import SHARED_FOLDER_SETTING, new_shared_path
from riskframe.sources.inputs import InputTables


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cohort_prunes_columns_and_limits_rows_per_patient_before_shuffle(
    spark, small_tables, plan_of
):
    plan = plan_of(cohort.benchmark_scores(spark, small_tables))
    assert count_shuffles(plan) == 1
    assert "row_number(), 1, Partial" in plan
    assert re.search(r"ReadSchema: struct<(.*)>", plan)[1].count(":") == 5


def test_all_thresholds_share_one_filtered_scan(spark, small_tables, plan_of):
    plan = plan_of(evaluation.flagged_workload(spark, small_tables))
    assert count_shuffles(plan) == 1
    assert re.search(r"PushedFilters: .*In\(observed_hospital_death", plan)


def test_score_windows_are_partitioned_by_slice(spark, small_tables, plan_of):
    plan = plan_of(evaluation.fold_metrics(spark, small_tables))
    partition_specs = re.findall(r"windowspecdefinition\(([^(]*)threshold", plan)
    assert partition_specs
    assert all("_slice" in spec for spec in partition_specs)
    assert "SinglePartition" not in plan


def test_linear_scoring_runs_in_the_jvm(spark, small_tables, plan_of):
    inputs = InputTables(spark, small_tables)
    plan = plan_of(
        score(inputs.new_stays, inputs.models(["prior_bedside"]), ["encounter_id"])
    )
    assert "Python" not in plan
    assert count_shuffles(plan) == 0


def test_scoring_shuffles_scores_and_not_features(spark, small_tables, plan_of):
    plan = plan_of(evaluation.score_saved_models(spark, small_tables))
    assert re.findall(r"Exchange\nInput \[(\d+)\]", plan) == ["2"]


def test_ranking_risk_factors_adds_no_shuffle(spark, small_tables, plan_of):
    plan = plan_of(explanation.top_risk_factors(spark, small_tables))
    assert count_shuffles(plan) == 1
    assert len(re.findall(r"^\(\d+\) ArrowEvalPython", plan, re.MULTILINE)) == 1


def test_intermediate_results_use_the_configured_shared_folder(spark):
    shared_folder = spark.conf.get(SHARED_FOLDER_SETTING)
    assert new_shared_path(spark, "x").startswith(shared_folder)
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_shared_folder_setting_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        new_shared_path(SimpleNamespace(sparkContext=context, conf={}), "x")
