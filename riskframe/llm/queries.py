"""Predefined queries that run the corpus operators on the Parquet tables in a data directory."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    get,
    length,
    lit,
    posexplode,
    sha2,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)

from riskframe.functions.columns import double_array, with_column_evaluated_once
from riskframe.llm.arrays import let, long_array
from riskframe.llm.fill_in_middle import fill_in_middle, restore_text
from riskframe.llm.importance import (
    fit_importance,
    gumbel_top_k,
    add_importance_weights,
)
from riskframe.llm.language import fit_language_filters, identify_language
from riskframe.llm.minhash import MinHash, to_hex
from riskframe.llm.mixing import plan_mix
from riskframe.llm.neighbours import nearest_neighbours
from riskframe.llm.packing import BestFit, pack_documents
from riskframe.llm.rows import sample_labels
from riskframe.llm.secret_scan import RULES, SecretScanner, find_secrets
from riskframe.llm.simhash import near_duplicate_groups
from riskframe.llm.tokens import Vocabulary
from riskframe.llm.top_products import quantize, top_inner_products
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.llm.warc import read_warc, write_warc
from riskframe.llm.whitening import Centre, fit_whitening, whiten
from riskframe.operators.joins import salted_join
from riskframe.session import new_shared_path, checkpoint

MAX_QUALITY_LABELS = 200_000


def _read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _is_held_out() -> Column:
    """Flag the 25% of documents that are held out from all model training."""
    bucket = crc32(col("doc_id").cast("string").cast("binary")) % 4
    return bucket.eqNullSafe(2).alias("held_out")


def standard_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix with cyclic source weights 5, 2, 1, a 150% word budget and at most two copies."""
    return plan_mix(docs, (5, 2, 1), budget=1.5, max_copies=2)


def standard_packing(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    ids_as: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Pack documents into 4096-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )
    fit = BestFit(max_tokens=4096, max_documents=4096)
    return pack_documents(
        docs, Vocabulary(path, end_id=1, wordwise=True), fit, ids_as=ids_as
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component.

    Edges connect fingerprints within a Hamming distance of 4.
    """
    docs = _read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", to_hex(array("fingerprint")))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, excluding the held-out split from training."""
    docs = _read_table(spark, data_dir, "documents")
    labels = _read_table(spark, data_dir, "labels")
    model = fit_toxicity(docs.filter(~_is_held_out()), labels.filter(~_is_held_out()))
    scored = score_toxicity(docs, model, threshold=0.3)
    return scored.select("doc_id", _is_held_out(), "score", "predicted")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top 5 other embeddings by quantized inner product."""
    vectors = _read_table(spark, data_dir, "embeddings")
    vectors = vectors.select(
        "vec_id", quantize(col("embedding"), 256).alias("embedding")
    )
    return top_inner_products(vectors.filter("vec_id % 50 = 0"), vectors, 5)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's training sequence, offset and token id checksum."""
    packed = standard_packing(_read_table(spark, data_dir, "documents"), ids_as=crc32)
    return packed.withColumnRenamed("ids", "ids_crc32")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the standard mix, and its source's target."""
    mix_plan = standard_mix(_read_table(spark, data_dir, "documents"))
    return mix_plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the held-out split from training."""
    docs = _read_table(spark, data_dir, "documents")
    predictions = identify_language(
        docs, fit_language_filters(docs.filter(~_is_held_out()))
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", "score")


def fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's MinHash fingerprint as a hex string."""
    fingerprint = to_hex(MinHash().fingerprint(col("text")))
    return _read_table(spark, data_dir, "documents").select(
        "doc_id", fingerprint.alias("fingerprint")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret count per rule, a digest of the rule spans, and all spans.

    Rule spans cover the whole match, so an assignment's span starts at the variable name.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[name] for name in fields))
        )
        return array_join(formatted, ",")

    kinds = [rule.kind for rule in RULES]
    scanner = SecretScanner(whole_matches=True)
    return find_secrets(_read_table(spark, data_dir, "documents"), scanner).select(
        "doc_id",
        *(size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality importance weight and whether resampling selects it.

    The target set is the positively labelled documents in a sample of at most
    ``MAX_QUALITY_LABELS`` training labels. The resampling fraction is that sample's positive rate,
    or 1 if there are no labels. ``score`` is the sigmoid of the log weight per n-gram.
    """
    docs = _read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _read_table(spark, data_dir, "labels").filter(~_is_held_out())
    labels = sample_labels(labels, "doc_id", "quality", MAX_QUALITY_LABELS)
    target = docs.join(
        labels.filter("label = 1"), col("doc_id") == col("id"), "left_semi"
    )
    weighted = checkpoint(
        add_importance_weights(docs, fit_importance(docs, target)).drop("text")
    )
    positive_rate = labels.agg(coalesce(avg("label"), lit(1.0))).first()[0]
    sample = gumbel_top_k(weighted, round(positive_rate * weighted.count()))
    score = expr("1 / (1 + exp(-log_weight / greatest(n_grams, 1))) AS score")
    return sample.select(
        "doc_id",
        _is_held_out(),
        score,
        col("selected").alias("keep"),
        "log_weight",
        "gumbel_key",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive in shared storage, then read back per-page metadata.

    Sizes and digests are computed from the archived payloads. A revisit record uses the payload of
    the response it refers to.
    """
    pages = _read_table(spark, data_dir, "pages")
    archive_path = new_shared_path(spark, "warc")
    write_warc(pages, archive_path, min_revisit_bytes=100)
    records = checkpoint(
        read_warc(spark, archive_path).select(
            col("page_id").cast(pages.schema["page_id"].dataType),
            "record_type",
            coalesce("refers_to", "record_id").alias("response"),
            length("payload").cast("long").alias("payload_bytes"),
            sha2("payload", 256).alias("payload_digest"),
        )
    )
    responses = records.filter("record_type = 'response'").selectExpr(
        "response", "page_id AS response_page", "payload_bytes", "payload_digest"
    )
    page_refs = records.select("page_id", "record_type", "response")
    # Force a sort-merge join: Spark would estimate the records' size from the index and broadcast.
    return salted_join(
        page_refs, responses.distinct().hint("merge"), ["response"]
    ).selectExpr(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(record_type = 'revisit', response_page, NULL) AS refers_to",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 100th embedding, find 10 approximate nearest neighbours via vantage-point trees."""
    vectors = _read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors.filter("vec_id % 100 = 0"), vectors, 10)


def infilling_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's infilling split, with digests of the output and the restored text."""
    return fill_in_middle(
        _read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        col("units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        sha2("output", 256).alias("output_sha256"),
        sha2(restore_text(), 256).alias("restored_sha256"),
    )


def _scaled_squared_distance(vector: Column, centre: Centre) -> Column:
    """Compute the exact sum of ``(n * x - S) ** 2`` over an integer vector, as a decimal.

    Substituting ``S = n * m + r`` gives ``n * n * |x - m| ** 2 - 2 * n * (x - m) . r + |r| ** 2``,
    so only three terms per row need a type wider than long. Returns null on overflow, for vectors
    about 3e9 or more from the mean.
    """
    n = centre.count
    means = [total // n for total in centre.sums]
    remainders = [int(total % n) for total in centre.sums]

    def decimal_lit(value: int) -> Column:
        return lit(str(value)).cast("decimal(38)")

    def scaled_dot(left: Column, right: Column, scale: int) -> Column:
        products = zip_with(left, right, lambda a, b: try_multiply(a, b))
        dot_product = aggregate(
            products, lit(0).cast("long"), lambda acc, x: try_add(acc, x)
        )
        return try_multiply(dot_product, decimal_lit(scale))

    centred = zip_with(
        vector, long_array(means), lambda x, m: try_subtract(coalesce(x, lit(0)), m)
    )
    row_terms = let(
        centred,
        lambda diff: scaled_dot(diff, diff, n * n)
        - scaled_dot(diff, long_array(remainders), 2 * n),
    )
    return row_terms + decimal_lit(sum(remainder**2 for remainder in remainders))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whiten quantized embeddings using the top 4 principal components of the distinct vectors.

    ``deviation`` is the squared distance from the mean of the ``n`` distinct vectors, scaled by
    ``n ** 2``. Above roughly ten million vectors it overflows a long and becomes null;
    ``wide_deviation`` retains the value as a decimal.
    """
    vectors = _read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    vectors = with_column_evaluated_once(
        vectors, "embedding", quantize(col("embedding"), 256)
    )
    vectors = vectors.filter("embedding IS NOT NULL")
    whitening = fit_whitening(vectors, components=4)
    deviation = _scaled_squared_distance(col("embedding"), whitening.centre)
    whitened = whiten(vectors, whitening).withColumn("wide_deviation", deviation)
    return whitened.select("vec_id", "wide_deviation", posexplode("whitened")).select(
        "vec_id",
        (col("pos") + 1).alias("component"),
        lit(whitening.centre.count).cast("long").alias("n"),
        col("wide_deviation").try_cast("long").alias("deviation"),
        col("col").alias("whitened"),
        get(double_array(whitening.explained), col("pos")).alias("explained"),
        lit(whitening.identity_error).alias("identity_error"),
        "wide_deviation",
    )
