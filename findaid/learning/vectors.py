"""Sparse unit vectors for listings and words, with no minimum feature frequency."""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.functions.text import porter_stems
from findaid.operators.relational import lookup, with_columns_once
from findaid.operators.sizing import repartition_by_size
from findaid.search.index import TextIndex
from findaid.sources.workspace import checkpoint, checkpoint_with_metrics

# Number of context words on each side of a word.
CONTEXT_WINDOW = 4
# Smoothing term added to the variance of each co-occurrence count, to downweight low counts without dropping them.
DOUBT = 4
# Approximate maximum number of features per row; longer vectors are split across several rows.
FEATURES_PER_ROW = 20_000
# Number of highest-weight features per vector used to generate neighbor candidates.
NUM_LEADING_FEATURES = 32

# Estimated memory per weight while its vector is being aggregated.
_COLLECTED_BYTES = 256


@dataclass(frozen=True)
class Vectors:
    """L2-normalized sparse vectors.

    `parts` is `(id, part, vector)`, where `vector` maps feature hash to weight; a feature is in the same part of every
    vector. `leads` is `(id, leads)`: the top features shared with at least one other vector, by descending weight.
    `count` is the number of vectors and `weights` is the total number of entries.
    """

    parts: DataFrame
    leads: DataFrame
    count: int
    weights: int


def tfidf_weights(index: TextIndex) -> DataFrame:
    """Return postings with a positive `weight` of tf * ln(N / df), where N is the number of documents with terms."""
    num_documents = index.documents.filter("dl > 0").count()
    postings = index.postings_with_df.filter(f"df < {num_documents}")
    return postings.selectExpr(
        *index.keys, "term", "tf", "df", f"tf * ln({num_documents} / df) AS weight"
    )


def unit_vectors(weights: DataFrame) -> Vectors:
    """Build unit vectors from `(id, feature, weight, shared)` rows; `shared` flags features another id also has."""
    weights, weight_metrics = checkpoint_with_metrics(
        weights.withColumn("feature", F.xxhash64("feature")), rows="count(*)"
    )
    norms = weights.groupBy("id").agg(
        F.expr("sqrt(sum(weight * weight)) AS norm"), F.expr("count(*) AS features")
    )
    norms, vector_metrics = checkpoint_with_metrics(
        norms, longest="coalesce(max(features), 1)", vectors="count(*)"
    )
    part = F.expr(
        f"pmod(feature, {math.ceil(vector_metrics['longest'] / FEATURES_PER_ROW)}) AS part"
    )
    entries = lookup(
        repartition_by_size(weights, ["id"], weight_metrics["rows"] * _COLLECTED_BYTES),
        norms,
        ["id"],
    ).groupBy("id", part)
    entries_expr = "sort_array(collect_list(struct(weight / norm AS weight, feature, shared)), false) AS entries"
    leads = f"transform(slice(filter(entries, e -> e.shared), 1, {NUM_LEADING_FEATURES}), e -> struct(e.weight, e.feature)) AS leads"
    vector_expr = "map_from_arrays(entries.feature, entries.weight) AS vector"
    parts = checkpoint(
        entries.agg(F.expr(entries_expr)).selectExpr("id", "part", vector_expr, leads)
    )
    top_features_expr = f"slice(sort_array(flatten(collect_list(leads)), false), 1, {NUM_LEADING_FEATURES})"
    leads = parts.filter("size(leads) > 0").groupBy("id")
    leads = leads.agg(
        F.expr(
            f"transform({top_features_expr}, e -> struct(e.feature, e.weight)) AS leads"
        )
    )
    return Vectors(
        parts.drop("leads"),
        checkpoint(leads),
        vector_metrics["vectors"],
        weight_metrics["rows"],
    )


def listing_vectors(index: TextIndex) -> Vectors:
    """Build a tf-idf vector for each listing with at least one positive weight."""
    return unit_vectors(
        tfidf_weights(index).selectExpr(
            "url AS id", "term AS feature", "weight", "df > 1 AS shared"
        )
    )


def word_vectors(texts: DataFrame) -> Vectors:
    """Build a context vector for each stem in `tokens` from the stems that co-occur with it more often than by chance.

    Contexts are weighted by t-score (Church et al., "Using Statistics in Lexical Analysis", 1991). Unlike mutual
    information, this keeps a single chance co-occurrence with a rare word from outweighing frequent collocations.
    """
    stemmed = with_columns_once(texts, stems=porter_stems("tokens"))
    words = stemmed.selectExpr("stems", "posexplode(stems) AS (place, word)")
    contexts = words.selectExpr(
        "word", f"explode(slice(stems, place + 2, {CONTEXT_WINDOW})) AS other"
    )
    # Count each unordered pair once and emit both directions afterward, which halves the shuffle.
    pairs = contexts.filter("word != other").selectExpr(
        "least(word, other) AS a", "greatest(word, other) AS b"
    )
    symmetric_counts = (
        pairs.groupBy("a", "b")
        .count()
        .selectExpr("stack(2, a, b, b, a) AS (id, feature)", "count AS met")
    )
    cooccurrences, metrics = checkpoint_with_metrics(
        symmetric_counts, total="coalesce(sum(met), 0)"
    )
    totals = checkpoint(
        cooccurrences.groupBy("id").agg(F.expr("double(sum(met)) AS total"))
    )
    for join_key in ("id", "feature"):
        cooccurrences = lookup(
            cooccurrences,
            totals.toDF(join_key, f"{join_key}_total"),
            [join_key],
            "inner",
        )
    t_score = f"(met - id_total * feature_total / {max(metrics['total'], 1)}) / sqrt(met + {DOUBT})"
    weighted = cooccurrences.selectExpr(
        "id", "feature", f"{t_score} AS weight", "true AS shared"
    )
    return unit_vectors(weighted.filter("weight > 0"))
