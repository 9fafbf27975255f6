import pickle
from collections import Counter
from dataclasses import astuple, replace
from pathlib import Path

import numpy as np
import pytest
from riskframe.models.specs import Forest
from riskframe.operators.scoring import score
from riskframe.session import BATCH_BYTES_SETTING, SMALL_BATCH_BYTES, get_shared_folder
from riskframe.sources import tree_store
from riskframe.sources.model_store import load_models, save_models
from riskframe.streaming import scoring
from riskframe.streaming.runner import read_parquet_stream
from riskframe.training import forest as forest_training
from riskframe.training import gini, validation
from riskframe.training.binning import Binning, Block, iter_blocks
from riskframe.training.dataset import EVERY_ROW, FitRequest
from riskframe.training.forest import fit_forests, pack_by_overlap
from riskframe.training.gini import NODE_DTYPE, Splitter
from tests import brute_force
from tests.comparison import assert_same_rows, materialize_models, wait_until
from tests.made_up import make_stays

LEARNER = Forest(n_estimators=30, min_samples_leaf=10, class_weight="balanced")


@pytest.fixture(scope="module")
def forests(training, design):
    learners = (
        LEARNER,
        replace(LEARNER, n_estimators=3, max_depth=2, max_features=None),
    )
    return materialize_models(
        fit_forests(
            training, [FitRequest("forest", learner, design) for learner in learners]
        )
    )


@pytest.fixture(scope="module")
def splitter(training, design):
    return Splitter(LEARNER, Binning(design, training.features).layout, (1.0, 1.0))


def test_generalizes_to_unseen_stays(forests):
    unseen_pdf = make_stays(1_000, seed=9).to_pandas().dropna(subset="hospital_death")
    assert (
        brute_force.roc_auc(
            unseen_pdf.hospital_death, brute_force.probability(forests[0], unseen_pdf)
        )
        > 0.72
    )


def test_node_statistics_match_bootstrap_sample(forests, training, design, splitter):
    stays_pdf = training.unpacked().toArrow().to_pandas()
    matrix = brute_force.design_matrix(design.terms, stays_pdf)
    labels = stays_pdf["_label"].to_numpy()

    def compute_impurity(weights):
        return weights @ labels * (weights @ (1 - labels)) / weights.sum()

    def find_min_split_impurity(weights):
        binning = Binning(design, training.features)
        return min(
            compute_impurity(weights * left_mask)
            + compute_impurity(weights * ~left_mask)
            for term, width in enumerate(binning.layout.term_width)
            for left_mask in matrix[:, term]
            <= binning.thresholds(term, np.arange(width - 1))[:, None]
            if min(
                np.count_nonzero(weights * left_mask),
                np.count_nonzero(weights * ~left_mask),
            )
            >= 10
        )

    def check_subtree(trees, node, weights, uses_all_terms):
        assert np.count_nonzero(weights) >= 10
        assert trees.cover[node] == pytest.approx(weights.sum())
        if trees.term[node] < 0:
            assert trees.value[node] == pytest.approx(weights @ labels / weights.sum())
            return
        left_mask = matrix[:, trees.term[node]] <= trees.threshold[node]
        sides = (weights * left_mask, weights * ~left_mask)
        if uses_all_terms:
            assert sum(map(compute_impurity, sides)) == pytest.approx(
                find_min_split_impurity(weights)
            )
        for child, side in zip(trees.children[node], sides):
            check_subtree(trees, child, side, uses_all_terms)

    for forest, uses_all_terms in zip(forests, (False, True)):
        for tree, root in enumerate(forest.trees.roots[:3]):
            bootstrap_counts = splitter.draws(tree, stays_pdf["_position"].to_numpy())
            check_subtree(
                forest.trees,
                root,
                bootstrap_counts * brute_force.balanced_weights(labels),
                uses_all_terms,
            )
    assert forests[1].node_count == 3 * 7


@pytest.mark.parametrize("spacing", [0, 10_000], ids=["by row", "by feature"])
def test_node_histograms_are_exact_and_built_in_bounded_chunks(
    splitter, spacing, monkeypatch
):
    rng = np.random.default_rng(0)
    n_rows = 3 * gini.CHUNK_ROWS
    layout = splitter.layout
    bins = rng.integers(
        0, layout.widths[:, None], (len(layout.widths), n_rows), layout.dtype
    )
    labels = rng.integers(0, 2, n_rows, np.int8)
    bootstrap_counts = rng.integers(1, 16, n_rows)
    node_by_row = rng.choice(3, n_rows, p=[0.9, 0.005, 0.095])
    reader = gini.BinReader(Block(np.arange(n_rows), labels, bins))
    row_indices = node_by_row.argsort(stable=True)
    original_read, chunk_sizes = reader.read, []
    reader.read = lambda columns, chunk: chunk_sizes.append(
        len(chunk)
    ) or original_read(columns, chunk)
    monkeypatch.setattr(gini, "DENSE_SPACING", spacing)
    terms = rng.permuted(np.tile(np.arange(len(layout.column)), (3, 1)), axis=1)
    histogram = splitter.count(
        reader,
        gini.NodeMembers(
            row_indices, node_by_row[row_indices], bootstrap_counts[row_indices]
        ),
        terms.T,
    )

    expected = []
    for (node, slot), term in np.ndenumerate(terms):
        feature_bins = bins[layout.column[term]]
        term_bins = np.where(
            feature_bins == layout.special[term], layout.special_bin[term], feature_bins
        )
        term_bins = (
            term_bins if layout.ordered[term] else feature_bins == layout.special[term]
        )
        for bin_index in np.unique(term_bins[node_by_row == node]):
            weights = (
                bootstrap_counts * (node_by_row == node) * (term_bins == bin_index)
            )
            bin_counts = (
                np.count_nonzero(weights),
                weights @ (1 - labels),
                weights @ labels,
            )
            expected.append((node, slot, bin_index, *bin_counts))
    assert histogram.tolist() == expected
    assert sum(chunk_sizes) == n_rows and max(chunk_sizes) == gini.CHUNK_ROWS


def make_random_block(layout, n_rows):
    rng = np.random.default_rng(1)
    bins = rng.integers(
        0, layout.widths[:, None], (len(layout.widths), n_rows), layout.dtype
    )
    return Block(np.arange(n_rows), rng.integers(0, 2, n_rows, np.int8), bins)


def test_two_bin_summaries_yield_same_splits_as_full_histograms(splitter):
    # The second node is too small to split, and the small nodes have many tied splits.
    node_sizes = [900, 12, *[20, 23] * 20, 1]
    rng = np.random.default_rng(2)
    node_by_row = rng.permutation(np.arange(len(node_sizes)).repeat(node_sizes))
    row_indices = node_by_row.argsort(stable=True)
    nodes = np.zeros(len(node_sizes), NODE_DTYPE)
    members = gini.NodeMembers(
        row_indices, node_by_row[row_indices], rng.integers(1, 3, len(row_indices))
    )
    nodes["node"], nodes["term"] = 64 + np.arange(len(node_sizes)), -1
    reader = gini.BinReader(make_random_block(splitter.layout, len(row_indices)))
    candidates = splitter.candidates(nodes)
    expected_nodes = nodes.copy()
    sides = splitter.best_sides(reader, members, candidates)
    expected = splitter.split(
        expected_nodes, candidates, splitter.count(reader, members, candidates)
    )
    assert len(sides) == 2 * len(nodes) > len(expected) > 0
    assert splitter.split(nodes, candidates, sides).tolist() == expected.tolist()
    assert nodes.tolist() == expected_nodes.tolist()


def test_small_batches_are_concatenated_into_large_blocks(splitter):
    block = make_random_block(splitter.layout, 90)
    batches = [
        block.take(row_indices).to_row(0, 0)
        for row_indices in np.split(np.arange(90), 3)
    ]
    [(_, concatenated)] = iter_blocks(batches, {0: splitter.layout})
    np.testing.assert_equal(tuple(concatenated), tuple(block))


def test_batch_size_is_reduced_during_fit_and_restored_on_error(
    spark, training, design, monkeypatch
):
    original_batch_bytes = spark.conf.get(BATCH_BYTES_SETTING)

    def raise_interrupted(*_):
        raise InterruptedError(spark.conf.get(BATCH_BYTES_SETTING))

    monkeypatch.setattr(forest_training, "_grow", raise_interrupted)
    with pytest.raises(InterruptedError, match=f"^{SMALL_BATCH_BYTES}$"):
        fit_forests(training, [FitRequest("forest", LEARNER, design)])
    assert (
        spark.conf.get(BATCH_BYTES_SETTING)
        == original_batch_bytes
        != str(SMALL_BATCH_BYTES)
    )


def test_bootstrap_counts_match_poisson_quantiles_of_row_hashes(splitter):
    positions = np.arange(50_000)
    uniform_samples = gini.uniform(LEARNER.random_state, gini._BOOTSTRAP, 3, positions)
    expected = np.searchsorted(gini._POISSON_CDF, uniform_samples)
    np.testing.assert_array_equal(splitter.draws(3, positions), expected)


def test_bootstrap_and_feature_sampling_are_unbiased(splitter):
    bootstrap_counts = np.array(
        [splitter.draws(tree, np.arange(20_000)) for tree in range(2)]
    )
    moments = (
        bootstrap_counts.mean(),
        bootstrap_counts.var(),
        np.corrcoef(bootstrap_counts)[0, 1],
    )
    assert moments == pytest.approx((1, 1, 0), abs=0.03)
    nodes = np.zeros(20_000, NODE_DTYPE)
    nodes["node"] = np.arange(len(nodes))
    candidates = splitter.candidates(nodes)
    assert np.diff(np.sort(candidates, axis=0), axis=0).all()
    term_counts = np.bincount(candidates.ravel(), minlength=len(splitter.layout.column))
    np.testing.assert_allclose(term_counts, term_counts.mean(), rtol=0.08)


@pytest.mark.parametrize(
    "task_rows", [5_000, 100, 1], ids=["tasks", "both phases", "histograms"]
)
def test_task_partitioning_does_not_change_trees(
    training, design, task_rows, monkeypatch
):
    learners = [replace(LEARNER, n_estimators=4, max_depth=depth) for depth in (4, 1)]
    requests = [FitRequest("forest", learner, design) for learner in learners]
    baseline_models = materialize_models(fit_forests(training, requests))
    monkeypatch.setattr(forest_training, "TREE_ROWS_AT_ONCE", 4 * training.size)
    monkeypatch.setattr(forest_training, "NODES_PER_ROW", 4)
    for actual, expected in zip(
        materialize_models(fit_forests(training, requests, task_rows)), baseline_models
    ):
        np.testing.assert_equal(astuple(actual.trees), astuple(expected.trees))


def test_chunking_oversized_blocks_does_not_change_trees(training, design, monkeypatch):
    requests = [
        FitRequest("forest", replace(LEARNER, n_estimators=2, max_depth=3), design)
    ]
    [expected] = materialize_models(fit_forests(training, requests))
    monkeypatch.setattr(forest_training, "MOST_ROWS", 150)
    [actual] = materialize_models(fit_forests(training, requests, task_rows=5_000))
    np.testing.assert_equal(astuple(actual.trees), astuple(expected.trees))


def test_shuffle_files_are_cleaned_up_after_each_tree_group(
    training, design, new_shuffle_files, monkeypatch
):
    remaining_files = []
    original_grow = forest_training._grow

    def spy(*args):
        result = original_grow(*args)
        remaining_files.append(new_shuffle_files())
        return result

    monkeypatch.setattr(forest_training, "_grow", spy)
    monkeypatch.setattr(forest_training, "TREE_ROWS_AT_ONCE", 2 * training.size)
    fit_forests(
        training, [FitRequest("forest", replace(LEARNER, n_estimators=4), design)]
    )
    assert remaining_files == [set(), set()]


def test_shuffle_files_are_cleaned_up_after_saving_forest(
    spark, training, design, new_shuffle_files, tmp_path
):
    fitted = fit_forests(
        training, [FitRequest("forest", replace(LEARNER, n_estimators=2), design)]
    )
    save_models(spark, fitted, str(tmp_path / "saved"))
    # Three small aggregation shuffles may remain: over all nodes, per tree and for the terms in use.
    assert wait_until(
        lambda: len({name.split("_")[1] for name in new_shuffle_files()}) <= 3
    )


def test_nodes_with_identical_rows_share_a_task():
    # Twenty trees each partition 400 rows into the same four nodes, in random order.
    partition_ids = (
        np.random.default_rng(0)
        .permuted(np.tile(np.arange(4), (20, 1)), axis=1)
        .ravel()
    )
    node_indices, row_indices = np.nonzero(
        partition_ids[:, None] == np.arange(400) // 100
    )
    node_sizes = np.append(np.full(80, 1_000), 0)
    tasks = pack_by_overlap(
        node_sizes, node_indices, row_indices, most_rows=1_500, most_work=np.inf
    )
    assert tasks[-1] == -1 and len(set(zip(tasks, partition_ids))) == 4
    assert set(
        np.bincount(
            pack_by_overlap(node_sizes, node_indices, row_indices, 1_500, 5_000)[:-1]
        )
    ) == {5}


@pytest.mark.parametrize("task_rows", [None, 120])
def test_task_rows_are_bounded_and_deduplicated_across_trees(
    training, design, task_rows, monkeypatch
):
    routed_batches = []
    original_routed = forest_training._routed

    def spy(*args):
        routed_batches.extend(
            original_routed(*args).select("task", "positions").collect()
        )
        return original_routed(*args)

    monkeypatch.setattr(forest_training, "_routed", spy)
    fit_forests(training, [FitRequest("forest", LEARNER, design)], task_rows)
    task_row_counts = Counter(
        (task, row)
        for task, positions in routed_batches
        for row in np.frombuffer(positions, np.int64)
    )
    assert set(task_row_counts.values()) == {1}
    max_rows = 3 * (task_rows or training.size / 4 + 1)
    assert max(Counter(task for task, _ in task_row_counts).values()) <= max_rows
    assert len(task_row_counts) < 0.63 * training.size * LEARNER.n_estimators / 2


@pytest.fixture(scope="module")
def sharded(spark, forests, training, design, tmp_path_factory):
    """Refit, save and load the first forest in shards, as if it were too large for memory."""
    max_nodes = forests[0].node_count * 3 // 4
    model_path = str(tmp_path_factory.mktemp("forest"))
    fitted = fit_forests(
        training, [FitRequest("forest", LEARNER, design)], max_nodes=max_nodes
    )
    save_models(spark, fitted, model_path)
    [loaded] = load_models(spark, model_path, max_nodes=max_nodes)
    assert len(fitted[0].trees.parts) == len(loaded.trees.parts) > 1
    assert len(pickle.dumps(loaded.trees)) < 2_000
    return loaded


def with_read_logging(model, log_path):
    """Return a copy of the model whose tree groups log every read to ``log_path``."""

    class LoggingTreeGroup:
        def __init__(self, group):
            self.group = group

        def read(self):
            with open(log_path, "a") as file:
                print(self.group.first, file=file)
            return self.group.read()

    parts = tuple(map(LoggingTreeGroup, model.trees.parts))
    return replace(model, trees=replace(model.trees, parts=parts))


def test_shard_scores_aggregate_correctly_for_duplicate_and_holdout_rows(
    forests, sharded, rows, training
):
    scores_pdf = score(
        rows.union(rows), [sharded, forests[1]], ["encounter_id"]
    ).toPandas()
    assert (
        set(scores_pdf.value_counts()) == {2} and len(scores_pdf) == 4 * training.size
    )
    actual, expected = (
        validation._score_held_out(training, {0: model}, [EVERY_ROW]).toArrow()
        for model in (sharded, forests[0])
    )
    assert_same_rows(actual, expected)


def test_loading_is_read_only_and_models_can_be_overwritten_in_place(
    spark, forests, sharded, tmp_path, monkeypatch
):
    monkeypatch.setattr(tree_store, "NODES_PER_FILE", 500)
    model_path = str(tmp_path / "odd name=50%25 é")
    save_models(spark, [sharded, replace(sharded, name="other")], model_path)
    save_models(spark, load_models(spark, model_path), model_path)

    def list_files():
        directories = (tmp_path, Path(get_shared_folder(spark)))
        return {path for directory in directories for path in directory.rglob("*")}

    existing_files = list_files()
    for loaded in materialize_models(load_models(spark, model_path)):
        np.testing.assert_equal(astuple(loaded.trees), astuple(forests[0].trees))
    [sharded_by_tree] = load_models(spark, model_path, ["other"], max_nodes=1)
    assert {len(part.files) for part in sharded_by_tree.trees.parts} == {1}
    assert (
        len({part.files for part in sharded_by_tree.trees.parts}) > 1
        and list_files() <= existing_files
    )


def test_sharded_forest_scores_a_stream(spark, forests, sharded, rows, tmp_path):
    input_path = str(tmp_path / "inbox")
    output_path = str(tmp_path / "output")
    rows.write.parquet(input_path)
    scoring.start_scoring(
        read_parquet_stream(spark, input_path), sharded, output_path
    ).awaitTermination()
    expected_df = score(rows, forests[:1], ["encounter_id"]).drop("model")
    assert_same_rows(
        scoring.read_predictions(spark, output_path).toArrow(), expected_df.toArrow()
    )
