"""Labeling functions for the toxicity model: built-in lexicons and regexes, and learned lexicons.

A *term* is a lower-case word, or a stem of three to eight letters followed by ``*``, which matches
any word with that prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    desc,
    explode_outer,
    log,
    row_number,
    when,
    xxhash64,
)

from riskframe.llm.copies import group_near_duplicates
from riskframe.llm.term_filter import TermFilter
from riskframe.llm.words import Words, group_into_lists, map_texts, iter_chunk_slices
from riskframe.operators.joins import lookup_join
from riskframe.session import checkpoint, create_small_dataframe

STEM_LENGTHS = range(3, 9)
NUM_WORD_VOTERS = 8
NUM_STEM_VOTERS = 3

# A term's evidence is the log-likelihood ratio of its toxic document rate against the base rate.
MIN_FEATURE_EVIDENCE = 5.0
MIN_FEATURE_PRECISION = 0.4
MIN_VOTER_EVIDENCE = 8.0
MIN_VOTER_PRECISION = 0.75
CANDIDATES_PER_DOCUMENT = 3

MAX_BROADCAST_TERMS = 200_000


@dataclass(frozen=True)
class Voter:
    """Votes toxic if a text has one of ``terms`` or matches the RE2 ``pattern``, else abstains."""

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None


def _make_lexicon_voter(name: str, terms: str) -> Voter:
    return Voter(name, tuple(terms.split()))


# Common abusive terms in English, German, French and Spanish, plus patterns typical of abuse.
STOCK_VOTERS = (
    _make_lexicon_voter(
        "insults",
        "cretin dimwit dumbass idiot idiots imbecile jerk loser moron morons stupid",
    ),
    _make_lexicon_voter(
        "contempt",
        "despicable filthy lowlife pathetic scum scumbag subhuman vermin vile",
    ),
    _make_lexicon_voter(
        "profanity",
        "asshole* bastard* bitch* bullshit dickhead fuck* shit shitty wanker*",
    ),
    _make_lexicon_voter(
        "other_languages",
        "arschloch dummkopf mistkerl vollidiot abruti connard crétin imbécile salaud "
        "cabrón estúpido gilipollas idiota imbécil pendejo",
    ),
    Voter(
        "directed",
        pattern=r"(?i)\byou(?:'re| are)? (?:so |such an? |an? )?(?:dumb|fool|useless)",
    ),
    Voter(
        "threats",
        pattern=r"(?i)\b(?:kill yourself|go to hell|shut up|(?:kill|hurt) you)\b",
    ),
    Voter(
        "masked", pattern=r"(?i)\b(?:f[*#@]+c?k|sh[*#@!1]t|b[*#@!1]tch|a[$*]{2}hole)"
    ),
    Voter("shouting", pattern=r"(?:[A-Z]{3,}[ ,!]+){4}"),
    Voter("exclaiming", pattern=r"[!?]{3}"),
)


def _expand_word_variants(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Expand each word into itself and its stems; return word indices and terms in word order."""
    lengths = pc.utf8_length(vocabulary).to_numpy()
    word_indices = [np.arange(len(vocabulary))]
    terms = [vocabulary]
    for length in STEM_LENGTHS:
        word_indices.append(np.flatnonzero(lengths >= length))
        stems = pc.utf8_slice_codeunits(vocabulary.take(word_indices[-1]), 0, length)
        terms.append(pc.utf8_rpad(stems, length + 1, "*"))
    word_indices = np.concatenate(word_indices)
    order = np.argsort(word_indices, kind="stable")
    return word_indices[order], pa.concat_arrays(terms).take(order)


def match_terms(texts: pa.Array, term_filter: TermFilter) -> Words:
    """Return the distinct terms from ``term_filter`` that occur in each text."""
    words = Words.letters(texts)
    word_indices, variants = _expand_word_variants(words.vocabulary)
    is_known = term_filter.features(variants) >= 0
    terms_by_word = group_into_lists(
        word_indices[is_known], variants.filter(is_known), len(words.vocabulary)
    )
    return words.replace(terms_by_word).once_per_text()


def _compute_document_frequencies(examples: DataFrame) -> DataFrame:
    """Count the distinct texts (``n``) and ``toxic`` texts that contain each ``term``.

    A term found in most of a near-duplicate group is treated as shared content and counted once
    for the group. Any other term is counted once per variant that contains it.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"]):
                words = Words.letters(batch["text"][chunk]).once_per_text()
                terms_by_word = group_into_lists(
                    *_expand_word_variants(words.vocabulary), len(words.vocabulary)
                )
                terms = words.replace(terms_by_word).once_per_text()
                doc_rows = batch[chunk].drop_columns("text").take(terms.rows)
                doc_terms = pa.table(doc_rows).append_column(
                    "code", pa.array(terms.codes)
                )
                sums = doc_terms.group_by([*keys, "code"], use_threads=False).aggregate(
                    [("n", "sum")]
                )
                sums = sums.append_column("term", terms.vocabulary.take(sums["code"]))
                yield from sums.select([*keys, "term", "n_sum"]).to_batches()

    keys = ["label", "group", "variants"]
    # Aggregate texts with no near duplicate together; exact duplicates share a total weight of one.
    weighted = examples.selectExpr(
        "text",
        "label",
        "if(variants > 1, group, 0) AS group",
        "variants",
        "1 / copies AS n",
    )
    schema = "label int, group long, variants long, term string, n_sum double"
    doc_count = F.round(F.sum("n_sum")).cast("long")
    is_shared_term = (col("variants") > 1) & (2 * doc_count > col("variants"))
    return (
        weighted.mapInArrow(count_terms, schema)
        .groupBy(*keys, "term")
        .agg(when(is_shared_term, 1).otherwise(doc_count).alias("texts"))
        .groupBy("term")
        .agg(
            F.sum("texts").alias("n"), F.sum(col("texts") * col("label")).alias("toxic")
        )
    )


def _find_predictive_terms(examples: DataFrame) -> DataFrame:
    """Return each toxicity-predicting ``term``, its confidence (``sureness``) and ``strong`` flag."""
    examples, groups = group_near_duplicates(examples)
    base_rate = groups.agg(avg("label")).first()[0]
    if not base_rate or base_rate == 1:
        return create_small_dataframe(
            groups.sparkSession, [], "term string, sureness double, strong boolean"
        )

    def log_likelihood_ratio(observed: Column, expected_rate: float) -> Column:
        return when(
            observed > 0, observed * log(observed / (col("n") * expected_rate))
        ).otherwise(0.0)

    toxic, n = col("toxic"), col("n")
    evidence = log_likelihood_ratio(toxic, base_rate) + log_likelihood_ratio(
        n - toxic, 1 - base_rate
    )
    # Rescale the term's precision so that the base rate maps to 0 and perfect precision to 1.
    precision = (toxic / n - base_rate) / (1 - base_rate)
    is_strong = (evidence >= MIN_VOTER_EVIDENCE) & (precision >= MIN_VOTER_PRECISION)
    return checkpoint(
        _compute_document_frequencies(examples)
        .filter(
            (evidence >= MIN_FEATURE_EVIDENCE) & (precision >= MIN_FEATURE_PRECISION)
        )
        .select("term", (toxic / (n + 4)).alias("sureness"), is_strong.alias("strong"))
    )


def _select_candidate_terms(
    toxic_docs: DataFrame, predictive_terms: DataFrame, term_filter: TermFilter
) -> list[str]:
    """Return the strong terms in any text's top ``CANDIDATES_PER_DOCUMENT``, ranked by confidence."""

    def extract_terms(texts: pa.Array) -> pa.Array:
        matches = match_terms(texts, term_filter)
        return group_into_lists(
            matches.rows, matches.vocabulary.take(matches.codes), len(texts)
        )

    term = explode_outer(map_texts(extract_terms, "array<string>", col("text"))).alias(
        "term"
    )
    doc_terms = checkpoint(
        toxic_docs.select(xxhash64("text").alias("digest"), term).distinct()
    )
    confidence_order = (desc("sureness"), "term")
    rank = row_number().over(Window.partitionBy("digest").orderBy(*confidence_order))
    ranked = lookup_join(
        doc_terms, predictive_terms, ["term"], MAX_BROADCAST_TERMS
    ).withColumn("rank", rank)
    candidates = ranked.filter((col("rank") <= CANDIDATES_PER_DOCUMENT) & col("strong"))
    candidates = candidates.select("term", "sureness").distinct().toArrow()
    return candidates.sort_by([("sureness", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def learn_lexicons(examples: DataFrame) -> tuple[list[Voter], TermFilter]:
    """Learn word and stem voters, and predictive term features, from ``text`` and a 0/1 ``label``.

    Exact and near duplicates of a text add no evidence for its terms. A strong term is added to a
    voter only if it is among the highest-confidence terms of some toxic document, which excludes
    benign words that merely co-occur with abuse. Voter size is therefore bounded by the number of
    examples, and the features use fixed memory regardless of vocabulary size.
    """
    predictive_terms = _find_predictive_terms(examples)
    term_filter = TermFilter.of(predictive_terms)
    candidates = _select_candidate_terms(
        examples.filter("label = 1"), predictive_terms, term_filter
    )

    voters = []
    for kind, is_stem, num_voters in (
        ("words", False, NUM_WORD_VOTERS),
        ("stems", True, NUM_STEM_VOTERS),
    ):
        terms = [term for term in candidates if term.endswith("*") == is_stem]
        for i in range(min(num_voters, len(terms))):
            voters.append(Voter(f"learned_{kind}_{i}", tuple(terms[i::num_voters])))
    return voters, term_filter
