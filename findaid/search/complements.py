"""Ranking for searches with only prohibited clauses, which return all non-excluded documents ordered by URL.

Such a result set is corpus-sized, so it is never sorted or joined. Documents are ranked once for all searches and
grouped into fixed-size buckets (the `shelf` column). A document's rank in a search is its global rank minus the number
of excluded documents before it, which are counted per bucket. Buckets are exploded into one row per result only in
the last step, after all shuffles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.operators.ordering import with_row_number, with_offsets
from findaid.operators.relational import explode_range, lookup, union_by_name

SHELF_SIZE = 1_024


def rank_complements(
    documents: DataFrame, n_docs: int, searches: DataFrame, excluded: DataFrame
) -> DataFrame:
    """For each `search_id` in `searches`, rank the `n_docs` documents, omitting those in `excluded (search_id, url)`.

    `documents` must have one row per `url`, and its other columns are preserved. `excluded` may contain duplicates.
    """
    position_exprs = [
        f"int((rank - 1) div {SHELF_SIZE}) AS shelf",
        f"int((rank - 1) % {SHELF_SIZE}) AS slot",
    ]
    bucketed_documents = with_row_number(documents, ["url"]).selectExpr(
        *position_exprs, *documents.columns
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("slot", F.struct(*documents.columns).alias("document")))
    )
    buckets = bucketed_documents.groupBy("shelf").agg(
        sorted_entries["document"].alias("documents")
    )

    search_buckets = explode_range(
        searches.select("search_id"), "0", str((n_docs - 1) // SHELF_SIZE), "shelf"
    )
    buckets_and_exclusions = union_by_name(
        [
            search_buckets,
            lookup(
                excluded,
                bucketed_documents.select("url", "shelf", "slot"),
                ["url"],
                "inner",
            ),
        ]
    )
    excluded_slots = buckets_and_exclusions.groupBy("search_id", "shelf").agg(
        F.expr("collect_set(slot) AS gaps")
    )
    excluded_slots = with_offsets(
        excluded_slots, ["search_id"], "shelf", "size(gaps)", "barred_before"
    )

    matches_expr = "transform(array_except(sequence(0, size(documents) - 1), gaps), slot -> documents[slot])"
    exploded = lookup(excluded_slots, buckets, ["shelf"], "inner").selectExpr(
        "search_id",
        f"shelf * {SHELF_SIZE}L - barred_before AS before",
        f"posexplode({matches_expr}) AS (place, document)",
    )
    return exploded.selectExpr("search_id", "document.*", "before + place + 1 AS rank")
