"""Top-k pruning: use score bounds from the posting block headers to skip documents that can't be in the results.

1. A score is at least the weight of any single term. The k-th best listing of any one term therefore gives a
   *threshold* that all of the query's top k results reach.
2. A document's *leading* term is the one with the highest maximum weight. Its score is at most that posting's weight
   plus the maximum weights of all lower-weighted terms. Only blocks where this bound reaches the threshold produce
   candidates (MaxScore, Turtle and Flood, 1995), so a common term queried with a rare one produces none.
3. For the remaining document ranges, the blocks of all query terms are fetched. A range's postings are exploded only
   if the sum of its block maxima reaches the threshold (Ding and Suel, 2011).

All bounds are safe, so the results and scores are the same as with exhaustive scoring.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.operators.relational import broadcast_if_small, lookup
from findaid.search.blocks import explode_postings
from findaid.search.index import QueryTerms, StoredIndex

# Scores tie if they agree to six decimals, so any score within this tolerance counts as reaching the threshold.
_TIE_TOLERANCE = 2e-6
_WEAKER_TERMS_WINDOW = "OVER (PARTITION BY query_id ORDER BY strongest, term ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"


def score_top_k_candidates(
    index: StoredIndex, query_terms: QueryTerms, k: int
) -> DataFrame:
    """Return `(query_id, doc, score)` for the candidates that remain after pruning.

    These include each query's top `k` documents and the best document of each of its top `k` listings.
    """
    candidate_ranges = broadcast_if_small(_find_candidate_blocks(index, query_terms, k))
    blocks = lookup(
        index.known(query_terms).join(index.blocks),
        candidate_ranges,
        ["query_id", "block"],
        "inner",
    )
    # This is the only shuffle of postings. It co-locates a range's blocks, and therefore all weights of its documents.
    blocks_with_bounds = blocks.withColumn("best", index.best_weight).withColumn(
        "bound", F.expr("sum(best) OVER (PARTITION BY query_id, block)")
    )
    hits = index.weighted(
        explode_postings(blocks_with_bounds.filter("bound >= threshold"))
    )
    doc_scores = hits.groupBy("query_id", "block", "doc", "threshold").agg(
        F.expr("sum(weight) AS score")
    )
    return doc_scores.filter("score >= threshold").select("query_id", "doc", "score")


def _find_candidate_blocks(
    index: StoredIndex, query_terms: QueryTerms, k: int
) -> DataFrame:
    """Return `(query_id, block, threshold)` for ranges that may contain a top-k result, without reading postings."""
    block_headers = query_terms.narrow(
        index.blocks.select("term", "block", "best_impact", "best_mark")
    )
    # The listing fingerprint (`best_mark`) is one byte, so each term is reduced to at most 257 rows before any shuffle.
    listing_impacts = block_headers.groupBy("term", "best_mark").agg(
        F.expr("max(best_impact) AS impact")
    )
    kth_impact = f"get(sort_array(collect_list(nvl2(best_mark, impact, NULL)), false), {int(k) - 1})"
    impact_bounds = listing_impacts.groupBy("term").agg(
        F.expr("max(impact) AS first"), F.expr(f"coalesce({kth_impact}, 0) AS kth")
    )

    terms = lookup(index.known(query_terms).rows, impact_bounds, ["term"], "inner")
    terms = terms.withColumns(
        {"strongest": index.weight_of("first"), "assured": index.weight_of("kth")}
    ).selectExpr(
        "query_id",
        "term",
        "df",
        f"max(assured) OVER (PARTITION BY query_id) - {_TIE_TOLERANCE}D AS threshold",
        f"coalesce(sum(strongest) {_WEAKER_TERMS_WINDOW}, 0) AS weaker",
    )
    candidates = (
        replace(query_terms, rows=terms)
        .join(block_headers)
        .filter(index.best_weight + F.col("weaker") >= F.col("threshold"))
    )
    return candidates.select("query_id", "block", "threshold").distinct()
