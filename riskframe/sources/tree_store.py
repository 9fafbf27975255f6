"""Store the nodes of large forests in Parquet, so that tasks can read complete trees in place.

Each row has a ``model`` and a ``nodes`` array with up to ``NODES_PER_ROW`` nodes from one tree.
Files are range-partitioned by tree, so a group of trees spans only one or a few files.
"""

from __future__ import annotations

import math
from itertools import batched, groupby
from urllib.parse import unquote

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, count, expr, inline

from riskframe.models.trees import StoredTrees, TreeGroup
from riskframe.roles import MODEL
from riskframe.sources import storage
from riskframe.sources.tables import CATALOG_PREFIX, read_table

# Maximum nodes a task holds in memory at once (about 60 MB), unless a single tree is larger.
MAX_NODES = 1_000_000
NODES_PER_FILE = 250_000
NODES_PER_ROW = 5_000

NODE_TYPE = (
    "struct<tree_no: int, node_no: int, term_no: int, threshold: double, left_node: int,"
    " right_node: int, leaf_value: double, cover: double>"
)


def read_model_table(spark: SparkSession, location: str) -> DataFrame:
    """Read the rows of all models at ``location``, including per-model subfolders."""
    if location.startswith(CATALOG_PREFIX):
        return read_table(spark, location)
    return spark.read.parquet(location, recursiveFileLookup=True, mergeSchema=True)


def repartition_by_tree(rows: DataFrame, node_count: int) -> DataFrame:
    """Range-partition node rows by model and tree, with one partition per output file."""
    num_files = max(1, math.ceil(node_count / NODES_PER_FILE))
    return rows.repartitionByRange(num_files, MODEL, col("nodes")[0]["tree_no"])


def locate_trees(
    rows: DataFrame, location: str, max_nodes: int = MAX_NODES
) -> dict[str, StoredTrees]:
    """Build a file index of each model's trees from ``rows``, which are read from ``location``.

    Nothing is written or copied, and only per-tree summaries are collected to the driver.
    """
    nodes_df = rows.select(MODEL, "_metadata.file_path", inline("nodes"))
    tree_stats_df = nodes_df.groupBy(MODEL, "tree_no").agg(
        count("*").alias("size"),
        expr("sum(leaf_value * cover) / max(cover) AS mean"),
        collect_set("file_path").alias("files"),
    )
    split_terms = dict(nodes_df.groupBy(MODEL).agg(collect_set("term_no")).collect())

    def build_tree_group(name: str, trees: tuple) -> TreeGroup:
        files = sorted({unquote(file) for tree in trees for file in tree.files})
        uris = tuple(storage.to_arrow_uri(rows.sparkSession, file) for file in files)
        return TreeGroup(name, trees[0].tree_no, trees[-1].tree_no, uris)

    trees_by_model = {}
    for name, model_trees in groupby(
        sorted(tree_stats_df.collect()), lambda tree: tree[MODEL]
    ):
        trees = list(model_trees)
        group_size = max(1, max_nodes // max(tree.size for tree in trees))
        trees_by_model[name] = StoredTrees(
            location=location,
            parts=tuple(
                build_tree_group(name, batch) for batch in batched(trees, group_size)
            ),
            count=len(trees),
            node_count=sum(tree.size for tree in trees),
            split_terms=np.array(sorted(split_terms[name]), np.intp),
            expected_total=sum(tree.mean for tree in trees),
        )
    return trees_by_model
