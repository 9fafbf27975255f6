"""Fit imputation, scaling and encoding on training rows and apply them to other stays.

The fitted state is a table with one row per :class:`~riskframe.models.terms.Term`. It is applied
with joins, so category cardinality is not limited by a single machine's memory. Only tables with
one or two rows per column are broadcast without a row count check. Each code is stored both as a
double and as the integer ``whole``, since doubles lose integer precision from 2 ** 53 up.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    get,
    lit,
    struct,
    when,
)

from riskframe.functions.columns import (
    array_of,
    as_double,
    as_long,
    category,
    melt,
    as_nullable_double,
    quoted,
    texts,
    variable_name,
    nan_as_null_exprs,
)
from riskframe.models.terms import INDICATOR, TERM_KINDS, Term
from riskframe.operators.joins import lookup_join
from riskframe.operators.ordering import running_totals
from riskframe.operators.quantiles import (
    ALL_ROWS,
    bin_edges,
    describe,
    quantile,
    value_counts,
)
from riskframe.roles import CODE, FOLD, ICU_ROLES, NUMERIC, TEXT, Features, ColumnRoles
from riskframe.session import checkpoint

BROADCAST_CATEGORIES = 100_000
MAX_TERMS = 200_000
MAX_FOLDS = 1_000

# Enough optional digits to format any double without scientific notation.
_PLAIN_DECIMAL = "0." + "#" * 340
_NULL_CODE = "double(NULL) AS code, bigint(NULL) AS whole"
_NULL_CATEGORY = f"struct(string(NULL) AS category, {_NULL_CODE})"
_CATEGORY_FIELDS = ("category", "code", "whole")
_HAS_CATEGORY_VALUE = "(category IS NOT NULL OR code IS NOT NULL)"


class ValueCounts(NamedTuple):
    """Optional precomputed ``value_counts`` for the numeric and categorical features."""

    numeric: DataFrame | None = None
    categorical: DataFrame | None = None


NO_VALUE_COUNTS = ValueCounts()


def _feature_lookup_columns(
    features: Features, names: Sequence[str]
) -> dict[str, Column]:
    """Map ``variable_no``, an index into ``names``, to ``raw_feature`` and ``feature_no``."""
    index_by_name = {name: i for i, name in enumerate(features.names)}
    indices = expr(array_of((str(index_by_name[name]) for name in names), "INT"))
    return {
        "raw_feature": variable_name(names),
        "feature_no": get(indices, col("variable_no")),
    }


def _variable_no(names: Sequence[str]) -> Column:
    """Return the ``variable_no`` that :func:`melt` assigns to a term's ``raw_feature``."""
    return (array_position(texts(names), col("raw_feature")) - 1).cast("int")


def numeric_statistics(
    rows: DataFrame,
    features: Features,
    subsets: Sequence[str] = ALL_ROWS,
    bins: int = 0,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute imputation and scaling statistics per subset and numeric feature.

    ``fill`` is the median. ``center`` and ``scale`` are the mean and population standard deviation
    after imputation, with a scale of 1 for constant features. All three are null if every value
    is missing. If ``bins`` is set, ``edges`` holds the bin edges that tree learners split on.
    """
    names = features.of_kind(NUMERIC)
    edges = bin_edges(bins) if bins else lit(None).cast("array<double>")
    n = "double(n_nonmissing + n_missing)"
    sum_squares = (
        f"squares + pow(fill - mean, 2) * n_nonmissing * try_divide(n_missing, {n})"
    )
    stddev = f"sqrt(try_divide({sum_squares}, {n}))"
    return describe(
        rows, names, subsets, counts, fill=quantile(0.5), edges=edges
    ).withColumns(
        {
            **_feature_lookup_columns(features, names),
            "center": expr(f"mean + (fill - mean) * try_divide(n_missing, {n})"),
            "scale": expr(f"IF({stddev} = 0, 1D, {stddev})"),
        }
    )


def fold_statistics(
    rows: DataFrame,
    assignments: DataFrame,
    features: Features,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Compute :func:`numeric_statistics` for each fold from the rows of all other folds.

    A key with several folds in ``assignments`` uses the lowest. Unassigned rows are excluded.
    """
    fold_by_key = assignments.groupBy(roles.key).agg(F.min(FOLD).alias("_fold"))
    rows = rows.join(fold_by_key, roles.key)
    folds = [fold for (fold,) in rows.select("_fold").distinct().take(MAX_FOLDS + 1)]
    if len(folds) > MAX_FOLDS:
        raise ValueError(f"A validation cannot have more than {MAX_FOLDS} folds")
    train_filters = [f"_fold != {fold}" for fold in folds]
    statistics = numeric_statistics(rows, features, train_filters or ALL_ROWS)
    fold = get(expr(array_of(map(str, folds), "INT")), col("subset"))
    return statistics.filter(fold.isNotNull()).select(
        fold.alias(FOLD),
        "raw_feature",
        "n_nonmissing",
        "n_missing",
        "fill",
        "center",
        "scale",
    )


def _category_values(features: Features) -> list[str]:
    """Build a SQL struct expression with ``_CATEGORY_FIELDS`` for each text and code feature."""
    return [
        (
            f"struct({category(name)} AS category, {_NULL_CODE})"
            if features.kinds[name] == TEXT
            else f"struct(string(NULL) AS category, {as_nullable_double(name)} AS code,"
            f" {as_long(name)} AS whole)"
        )
        for name in features.categorical
    ] or [_NULL_CATEGORY]


def _category_counts(
    rows: DataFrame,
    features: Features,
    subsets: Sequence[str],
    counts: DataFrame | None = None,
) -> DataFrame:
    if counts is None:
        counts = value_counts(rows, _category_values(features), subsets)
    count_columns = ", ".join(f"rows_{i}" for i in range(len(subsets)))
    explode_expr = f"posexplode(array({count_columns})) AS (subset, rows)"
    return counts.selectExpr("variable_no", "value.*", explode_expr).filter("rows > 0")


def _most_frequent() -> Column:
    """Aggregate category counts to the most frequent code, choosing the smallest on ties."""
    sort_key = "struct(code IS NULL, -rows, code, whole)"
    return expr(f"min_by(struct(code, whole), {sort_key})").alias("mode")


def category_terms(
    rows: DataFrame,
    features: Features,
    subsets: Sequence[str] = ALL_ROWS,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Build one term per subset and distinct value of each text and code feature."""
    counts = _category_counts(rows, features, subsets, counts)
    feature_stats = counts.groupBy("subset", "variable_no").agg(
        _most_frequent(),
        expr(f"count_if({_HAS_CATEGORY_VALUE}) = 1 AS is_constant"),
        expr(f"sum(IF({_HAS_CATEGORY_VALUE}, 0, rows)) AS gaps"),
    )
    code_str = f"IF(code = double(whole), string(whole), format_number(code, '{_PLAIN_DECIMAL}'))"
    label = coalesce("category", expr(code_str))
    return (
        counts.join(broadcast(feature_stats), ["subset", "variable_no"])
        .filter(_HAS_CATEGORY_VALUE)
        .withColumns(_feature_lookup_columns(features, features.categorical))
        .withColumn("kind", when(col("code").isNull(), TEXT).otherwise(CODE))
        .withColumn("transformed_feature", concat_ws("_", "raw_feature", label))
        .withColumns({"fill": col("mode.code"), "whole_fill": col("mode.whole")})
        .withColumn("is_fill", expr("code = mode.code AND whole <=> mode.whole"))
        .withColumn("rows", expr("rows + IF(is_fill, gaps, 0)"))
        .drop("variable_no", "mode", "gaps")
    )


def _scaled_terms(statistics: DataFrame) -> DataFrame:
    """Build numeric terms for features with values, and indicators for those with missing values."""
    missing_rate = "try_divide(n_missing, n_nonmissing + n_missing)"
    numeric = (
        "struct(n_nonmissing > 0 AS needed, raw_feature AS transformed_feature,"
        f" '{NUMERIC}' AS kind, fill, center, scale, is_constant)"
    )
    indicator = (
        "struct(n_missing > 0 AS needed,"
        " 'missingindicator_' || raw_feature AS transformed_feature,"
        f" '{INDICATOR}' AS kind, double(NULL) AS fill, {missing_rate} AS center,"
        f" IF(n_nonmissing = 0, 1D, sqrt({missing_rate} * (1 - {missing_rate}))) AS scale,"
        " n_nonmissing = 0 AS is_constant)"
    )
    columns = (
        "subset",
        "raw_feature",
        "feature_no",
        "edges",
        "n_nonmissing + n_missing AS rows",
    )
    terms = statistics.selectExpr(*columns, f"inline(array({numeric}, {indicator}))")
    return terms.filter("needed").drop("needed")


def terms_by_subset(
    rows: DataFrame,
    features: Features,
    subsets: Sequence[str] = ALL_ROWS,
    bins: int = 0,
    counts: ValueCounts = NO_VALUE_COUNTS,
) -> DataFrame:
    """Fit terms for all subsets at once. ``place`` is the sort key: kind, feature, category."""
    scaled = _scaled_terms(
        numeric_statistics(rows, features, subsets, bins, counts.numeric)
    )
    categories = category_terms(rows, features, subsets, counts.categorical)
    terms = scaled.unionByName(categories, allowMissingColumns=True)
    kind_no = array_position(texts(TERM_KINDS), col("kind")).alias("kind_no")
    return terms.withColumn("place", struct(kind_no, "feature_no", *_CATEGORY_FIELDS))


def fit_terms(rows: DataFrame, features: Features) -> DataFrame:
    """Fit the preprocessing and return one row per term, with a zero-based ``term_no``."""
    fields = ("whole", "is_fill", *Term._fields)
    terms = checkpoint(terms_by_subset(rows, features).select("place", *fields))
    ranked = running_totals(terms, [], "place", {"terms": "1"})
    return ranked.select(expr("int(terms_upto - 1)").alias("term_no"), *fields)


class FittedTerm(NamedTuple):
    """A term with its non-constant flag, optional feature bin edges and row count."""

    term: Term
    varies: bool
    edges: list[float] | None
    rows: int


def collect_terms(
    rows: DataFrame,
    features: Features,
    subsets: Sequence[str] = ALL_ROWS,
    bins: int = 0,
    counts: ValueCounts = NO_VALUE_COUNTS,
) -> list[list[FittedTerm]]:
    """Fit each subset's terms and collect them to the driver in sorted order.

    Raises ``ValueError`` if the total exceeds ``MAX_TERMS`` times the number of subsets.
    """
    max_terms = MAX_TERMS * len(subsets)
    terms = terms_by_subset(rows, features, subsets, bins, counts).limit(max_terms + 1)
    columns = (
        "subset",
        "is_constant",
        "edges",
        "rows",
        "whole",
        "whole_fill",
        *Term._fields,
    )
    table = terms.orderBy("place").select(*columns).toArrow()
    if len(table) > max_terms:
        raise ValueError(
            f"More than {MAX_TERMS} terms: exclude the features that hold free text"
        )
    grouped = [[] for _ in subsets]
    for subset, is_constant, edges, count, *fields in zip(*table.to_pydict().values()):
        term = Term(*fields[2:]).with_whole_codes(*fields[:2])
        grouped[subset].append(FittedTerm(term, not is_constant, edges, count))
    return grouped


def _melt_numeric_features(
    stays: DataFrame, features: Features, roles: ColumnRoles
) -> DataFrame:
    return melt(stays, map(as_double, features.of_kind(NUMERIC)), [roles.key])


def impute_numeric(
    stays: DataFrame,
    rows: DataFrame,
    features: Features,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Unpivot the numeric features of ``stays`` and impute medians from the training ``rows``.

    Features with no training values are dropped. ``missing_indicator`` is null for features with
    no missing values in training.
    """
    feature_stats = numeric_statistics(rows, features).filter("n_nonmissing > 0")
    return (
        _melt_numeric_features(stays, features, roles)
        .join(broadcast(feature_stats), "variable_no")
        .select(
            roles.key,
            "raw_feature",
            coalesce("value", "fill").alias("value"),
            expr("IF(n_missing > 0, int(value IS NULL), NULL)").alias(
                "missing_indicator"
            ),
        )
    )


def impute_categories(
    stays: DataFrame,
    rows: DataFrame,
    features: Features,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Impute text features with ``missing`` and code features with their training mode."""
    codes = features.of_kind(CODE)
    counts = _category_counts(rows, Features(dict.fromkeys(codes, CODE)), ALL_ROWS)
    modes = (
        counts.filter(_HAS_CATEGORY_VALUE)
        .groupBy("variable_no")
        .agg(_most_frequent())
        .collect()
    )
    fill_values = {
        i: whole if float(whole or 0) == code else code for i, (code, whole) in modes
    }
    dtypes = dict(stays.dtypes)
    return stays.select(
        roles.key,
        *(expr(category(name)).alias(name) for name in features.of_kind(TEXT)),
        *(
            coalesce(expr(value), lit(fill_values.get(i)).cast(dtypes[name])).alias(
                name
            )
            for i, (name, value) in enumerate(
                zip(codes, nan_as_null_exprs(stays, codes))
            )
        ),
    )


def _match_categories(
    stays: DataFrame, terms: DataFrame, features: Features, how: str, roles: ColumnRoles
) -> DataFrame:
    """Join each categorical value in ``stays`` to its term; missing codes match the mode's term."""
    key_struct = f"struct({', '.join(_CATEGORY_FIELDS)})"
    join_keys = expr(
        f"IF(is_fill, array({key_struct}, {_NULL_CATEGORY}), array({key_struct}))"
    )
    lookup = (
        terms.filter(col("kind").isin(TEXT, CODE))
        .withColumn("variable_no", _variable_no(features.categorical))
        .withColumn("value", explode(join_keys))
    )
    melted = melt(stays, _category_values(features), [roles.key])
    return lookup_join(
        melted, lookup, ["variable_no", "value"], BROADCAST_CATEGORIES, how
    )


def one_hot(
    stays: DataFrame,
    rows: DataFrame,
    features: Features,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Encode each categorical value in ``stays`` as an index into the sorted training categories.

    ``hot_index`` is null for an unseen value, which encodes as all zeros.
    """
    terms = checkpoint(
        category_terms(rows, features).withColumn("place", struct(*_CATEGORY_FIELDS))
    )
    ranked = running_totals(terms, ["raw_feature"], "place", {"categories": "1"})
    cardinalities = terms.groupBy("raw_feature").count()
    return (
        _match_categories(stays, ranked, features, "left", roles)
        .withColumn("raw_feature", variable_name(features.categorical))
        .join(broadcast(cardinalities), "raw_feature", "left")
        .filter("raw_feature IS NOT NULL")
        .selectExpr(
            quoted(roles.key),
            "raw_feature",
            "int(coalesce(count, 0)) AS n_categories",
            "int(categories_upto - 1) AS hot_index",
        )
    )


def design_matrix(
    stays: DataFrame,
    terms: DataFrame,
    features: Features,
    roles: ColumnRoles = ICU_ROLES,
) -> DataFrame:
    """Build the design matrix for ``stays`` in long format, omitting one-hot entries that are 0."""
    scaled_terms = terms.filter(col("kind").isin(NUMERIC, INDICATOR)).withColumn(
        "variable_no", _variable_no(features.of_kind(NUMERIC))
    )
    unscaled = f"IF(kind = '{NUMERIC}', coalesce(value, fill), double(value IS NULL))"
    columns = (quoted(roles.key), "term_no", "transformed_feature")
    scaled = (
        _melt_numeric_features(stays, features, roles)
        .join(broadcast(scaled_terms), "variable_no")
        .selectExpr(*columns, f"({unscaled} - center) / scale AS value")
    )
    encoded = _match_categories(stays, terms, features, "inner", roles)
    return scaled.unionByName(encoded.selectExpr(*columns, "1D AS value"))
