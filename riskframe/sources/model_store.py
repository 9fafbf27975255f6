"""Persist fitted models as a Parquet table that any engine can query, without pickling.

Each model has one header row of ``MODEL_SCHEMA``. A fitted forest's header row has no ``nodes``;
they are stored in separate rows with the same model name and no ``terms``, which are processed only
on executors. A loaded forest reads them in place. If a term's code or fill is an integer that a
double cannot represent exactly, it is also stored as ``whole_code`` or ``whole_fill``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, size
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskframe.models.model import LINEAR, Model
from riskframe.models.terms import Term
from riskframe.models.trees import LEAF, Trees
from riskframe.roles import MODEL
from riskframe.session import pin_and_release
from riskframe.sources.tree_store import (
    MAX_NODES,
    NODE_TYPE,
    repartition_by_tree,
    locate_trees,
    read_model_table,
)

MODEL_SCHEMA = f"""
    model string, family string, intercept double,
    terms array<struct<
        term_no: int, transformed_feature: string, raw_feature: string, kind: string,
        category: string, code: double, fill: double, center: double, scale: double,
        coefficient: double, whole_code: bigint, whole_fill: bigint>>,
    nodes array<{NODE_TYPE}>
"""


def _nodes_to_structs(trees: Trees, node_type: pa.StructType) -> pa.StructArray:
    is_leaf = trees.term == LEAF
    root_offsets = trees.roots[trees.tree]
    values_and_masks = (
        (trees.tree, None),
        (np.arange(len(root_offsets)) - root_offsets, None),
        (trees.term, is_leaf),
        (trees.threshold, is_leaf),
        (trees.children[:, 0] - root_offsets, is_leaf),
        (trees.children[:, 1] - root_offsets, is_leaf),
        (trees.value, ~is_leaf),
        (trees.cover, None),
    )
    arrays = [
        pa.array(values, mask=null_mask).cast(field.type)
        for field, (values, null_mask) in zip(node_type, values_and_masks)
    ]
    return pa.StructArray.from_arrays(arrays, fields=list(node_type))


def _terms_to_structs(model: Model) -> list[dict]:
    weights = (
        model.coefficients.tolist()
        if model.family == LINEAR
        else [None] * len(model.terms)
    )
    structs = []
    for term_no, (term, weight) in enumerate(zip(model.terms, weights)):
        structs.append(
            fields := {"term_no": term_no, **term._asdict(), "coefficient": weight}
        )
        for name in ("code", "fill"):
            if isinstance(fields[name], int):
                fields |= {name: float(fields[name]), f"whole_{name}": fields[name]}
    return structs


def _parse_term(fields: dict) -> Term:
    term = Term(*(fields[name] for name in Term._fields))
    return term.with_whole_codes(fields.get("whole_code"), fields.get("whole_fill"))


def to_table(spark: SparkSession, models: Sequence[Model]) -> DataFrame:
    """Serialize each model to a ``MODEL_SCHEMA`` row, excluding nodes already in storage."""
    spark_schema = StructType.fromDDL(MODEL_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    nodes_type = arrow_schema.field("nodes").type

    def to_record_batch(model: Model) -> pa.RecordBatch:
        nodes = pa.array([], nodes_type.value_type)
        if isinstance(model.trees, Trees):
            nodes = _nodes_to_structs(model.trees, nodes.type)
        nodes_column = pa.ListArray.from_arrays([0, len(nodes)], nodes, nodes_type)
        columns = [
            [model.name],
            [model.family],
            [model.intercept],
            [_terms_to_structs(model)],
            nodes_column,
        ]
        return pa.record_batch(columns, schema=arrow_schema)

    return spark.createDataFrame(
        pa.Table.from_batches(map(to_record_batch, models), arrow_schema), spark_schema
    )


def _load_node_rows(spark: SparkSession, model: Model) -> DataFrame:
    """Load and materialize a stored model's node rows, since saving may overwrite their files."""
    is_node_row = (col(MODEL) == model.trees.parts[0].model) & (size("nodes") > 0)
    nodes_df = repartition_by_tree(
        read_model_table(spark, model.trees.location).where(is_node_row),
        model.node_count,
    )
    header_columns = map(lit, (model.name, model.family, float(model.intercept)))
    return pin_and_release(nodes_df.select("nodes")).select(
        *header_columns, array(), "nodes"
    )


def save_models(spark: SparkSession, models: Sequence[Model], location: str) -> None:
    """Write the models to ``location``, overwriting any existing data.

    Any forest previously loaded from that location must be reloaded afterwards.
    """
    node_dfs = (_load_node_rows(spark, model) for model in models if model.is_stored)
    models_df = reduce(DataFrame.union, node_dfs, to_table(spark, models))
    models_df.write.parquet(location, mode="overwrite")


def _model_from_row(header: pa.Table) -> Model:
    """Deserialize a model from its header row, excluding trees stored in separate node rows."""
    name, family, intercept = (
        header[column][0].as_py() for column in (MODEL, "family", "intercept")
    )
    terms = sorted(header["terms"][0].as_py(), key=lambda term: term["term_no"])
    model = Model(name, family, tuple(map(_parse_term, terms)), intercept)
    if family == LINEAR:
        return replace(
            model, coefficients=np.array([term["coefficient"] for term in terms], float)
        )
    if len(header["nodes"][0]):
        trees = Trees.from_table(pa.Table.from_struct_array(header["nodes"][0].values))
        term_indices = np.searchsorted([term["term_no"] for term in terms], trees.term)
        return replace(
            model,
            trees=replace(trees, term=np.where(trees.term == LEAF, LEAF, term_indices)),
        )
    return model


def load_models(
    spark: SparkSession,
    location: str,
    names: Sequence[str] = (),
    max_nodes: int = MAX_NODES,
) -> list[Model]:
    """Load the named models in the given order, or all models sorted by name.

    Nothing is written. Raises ``ValueError`` for an unknown name.
    """
    models_df = read_model_table(spark, location)
    if names:
        models_df = models_df.where(col(MODEL).isin(list(names)))
    headers = models_df.where(size("terms") > 0).toArrow()
    index_by_name = {
        name: index for index, name in enumerate(headers[MODEL].to_pylist())
    }
    missing = [name for name in names if name not in index_by_name]
    if missing:
        raise ValueError(f"No model at {location} is named: {', '.join(missing)}")
    models = [
        _model_from_row(headers.slice(index_by_name[name], 1))
        for name in names or sorted(index_by_name)
    ]
    if forest_names := [
        model.name for model in models if model.family != LINEAR and not model.trees
    ]:
        stored_trees = locate_trees(
            models_df.where(col(MODEL).isin(forest_names)), location, max_nodes
        )
        if missing_forests := set(forest_names).difference(stored_trees):
            raise ValueError(
                f"No trees at {location} for: {', '.join(sorted(missing_forests))}"
            )
        models = [
            replace(model, trees=stored_trees.get(model.name, model.trees))
            for model in models
        ]
    return models
