from datetime import datetime
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from riskframe.operators import significance
from riskframe.operators.significance import auc_differences, get_latest_scores
from riskframe.roles import OBSERVED, PREDICTED
from riskframe.session import create_small_dataframe
from tests.made_up import to_spark


def collect_auc_differences(spark, wide_pdf):
    long_pdf = wide_pdf.reset_index(names="encounter_id").melt(
        ["encounter_id", OBSERVED], var_name="model", value_name=PREDICTED
    )
    return {
        row[:2]: row[2:]
        for row in auc_differences(to_spark(spark, long_pdf.dropna())).collect()
    }


@pytest.mark.parametrize("broadcast_limit", [10_000, 0], ids=["broadcast", "salted"])
def test_auc_differences_match_pairwise_brute_force(
    spark, broadcast_limit, monkeypatch
):
    monkeypatch.setattr(significance, "BROADCAST_SCORES", broadcast_limit)
    risk, outcome_draws, noise = np.random.default_rng(0).random((3, 600))
    wide_pdf = pd.DataFrame(
        {
            OBSERVED: (outcome_draws < risk**3).astype(np.int32),
            "fine": risk,
            "Coarse": np.where(noise < 0.3, np.nan, (risk * noise).round(1)),
            "flat": 0.5,
        }
    )
    actual = collect_auc_differences(spark, wide_pdf)
    assert len(actual) == 3
    for pair in combinations(sorted(wide_pdf.columns[1:]), 2):
        paired_pdf = wide_pdf.dropna(subset=list(pair))
        deaths, survivors = (
            paired_pdf[paired_pdf[OBSERVED] == label] for label in (1, 0)
        )
        concordance = [
            np.sign(np.subtract.outer(deaths[m].values, survivors[m].values)) / 2
            for m in pair
        ]
        diffs = [(concordance[0] - concordance[1]).mean(axis) for axis in (0, 1)]
        mean = diffs[0].mean()
        std_error = np.sqrt(sum(d.var(ddof=1) / len(d) for d in diffs))
        interval = (mean - 1.96 * std_error, mean + 1.96 * std_error)
        assert actual[pair] == pytest.approx(
            (len(paired_pdf), len(deaths), mean, std_error, *interval)
        )


def test_too_few_paired_stays_give_nulls_and_constant_difference_has_zero_std_error(
    spark,
):
    missing = np.nan
    wide_pdf = pd.DataFrame(
        {
            OBSERVED: np.array([0, 0, 0, 1, 1], np.int32),
            "right": [0.1, 0.2, 0.3, 0.8, 0.9],
            "wrong": [0.9, 0.8, 0.7, 0.2, 0.1],
            "one_death": [0.5, 0.5, missing, 0.5, missing],
            "no_death": [missing, missing, 0.5, missing, missing],
        }
    )
    actual = collect_auc_differences(spark, wide_pdf)
    assert actual["right", "wrong"] == (5, 2, 1, 0, 1, 1)
    assert actual["one_death", "right"] == (3, 1, -0.5, None, None, None)
    assert actual["no_death", "right"] == (1, 0, None, None, None, None)
    assert ("no_death", "one_death") not in actual


def test_latest_valid_score_is_joined_to_the_stay_label(spark):
    logged = [
        (1, 1, 0.9),
        (1, 2, 0.3),
        (1, 2, 0.4),
        (1, 3, np.nan),
        (1, 4, 1.5),
        (2, 1, 0.5),
    ]
    scores_df = create_small_dataframe(
        spark,
        [("m", key, 0, datetime(2020, 1, day), risk) for key, day, risk in logged],
        f"model string, encounter_id long, {OBSERVED} int, scored_at timestamp, {PREDICTED} double",
    )
    stays_df = create_small_dataframe(
        spark, [(1, 1), (3, 0)], "encounter_id long, hospital_death int"
    )
    assert get_latest_scores(scores_df, stays_df).select(
        OBSERVED, PREDICTED
    ).collect() == [(1, 0.4)]
