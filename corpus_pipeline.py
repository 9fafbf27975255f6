"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the data directory. All
stages except the last return the columns of ``documents``.

Every stage processes text of any length without truncation and returns an empty result for empty
input. All stages except the last pass extra columns through unchanged, regardless of their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from riskframe.llm.language import UNDETERMINED, fit_language_filters, identify_language
from riskframe.llm.mixing import emit_copies
from riskframe.llm.queries import standard_mix, standard_packing
from riskframe.llm.secret_scan import redact_secrets
from riskframe.llm.simhash import drop_near_duplicates
from riskframe.session import new_shared_path

MIN_LANGUAGE_SCORE = 0.3


def _with_original_row(docs: DataFrame, *input_cols: str) -> DataFrame:
    """Select ``input_cols`` and a ``row`` struct of all columns, so operators cannot overwrite them."""
    return docs.select(*input_cols, struct("*").alias("row"))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents with no letters or with few n-grams from any language in ``lang``.

    If no document has a language label, there is no training data and every text containing a
    letter is kept. Null and empty texts are dropped. A null ``lang`` only excludes the row from
    training. Duplicate rows are either all kept or all dropped.
    """
    filters = fit_language_filters(docs)
    if not filters.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return (
        identify_language(_with_original_row(docs, "text"), filters)
        .filter(is_known)
        .select("row.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents by SimHash, keeping the smallest id in each near-duplicate cluster.

    Null, empty and blank texts count as duplicates of each other, so only one is kept. Exact
    duplicate rows are also reduced to one.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``.

    Null text stays null with a null count, and empty text has a count of 0. All rows are kept,
    including duplicates.
    """
    return redact_secrets(docs).withColumn("n_chars", length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share; copies keep their ``doc_id``.

    A null source is treated as a separate source. Null and empty texts have no words, so they do
    not count towards a share. Duplicate rows are sampled individually, and each row is emitted at
    most twice.
    """
    return emit_copies(
        standard_mix(_with_original_row(docs, "doc_id", "text", "source"))
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids of each document chunk, with its assigned sequence and offset.

    Null or empty text produces one chunk containing only the end token. Duplicate rows are all
    packed, and columns other than the id and text are ignored.
    """
    return standard_packing(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared directory."""
    output_dir = new_shared_path(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        result.write.parquet(f"{output_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{output_dir}/{name}")
    return docs
