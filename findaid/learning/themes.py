"""Cluster the catalog into broad themes using spherical k-means on full tf-idf vectors.

Centroids are a table with one row per term, so the vocabulary can be any size. A listing is compared with a
leave-one-out centroid of its own theme; otherwise its rare words would lock it into its initial assignment.

Vectors are checkpointed once, in blocks of bounded size. Each iteration shuffles only the theme assignments and the
centroid rows that each block needs, so vectors are never reshuffled and centroids are never collected to the driver.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, PandasCogroupedOps
from pyspark.sql import functions as F

from findaid.operators.ordering import top_k
from findaid.operators.relational import first_per_key, lookup, with_columns_once
from findaid.sources.workspace import (
    IterativeCheckpointer,
    bucketed_checkpoint,
    checkpoint,
    checkpoint_with_metrics,
)

# Stop when an iteration improves cohesion (the sum of the L2 norms of the theme sums) by less than this fraction.
TOLERANCE = 2e-3
# Approximate maximum number of weights per block of vectors.
BUCKET_WEIGHTS = 2_000_000


def train(weights: DataFrame, num_themes: int) -> tuple[DataFrame, DataFrame]:
    """Cluster `weights (url, term, tf, weight)`; return `(url, theme)` and unit centroids `(theme, term, weight)`.

    Identical vectors share a theme, and no theme is empty unless there are fewer distinct vectors than themes.
    """
    listings, metrics = checkpoint_with_metrics(
        _unit_vectors(weights), weights="coalesce(sum(size(entries)), 0)"
    )
    num_buckets = max(
        math.ceil(metrics["weights"] / BUCKET_WEIGHTS),
        weights.sparkSession.sparkContext.defaultParallelism,
    )
    vectors = first_per_key(listings, ["id"], ["url"], copies="count(*)").drop("url")
    vectors = bucketed_checkpoint(
        vectors.withColumn("block", F.expr(f"pmod(hash(id), {num_buckets})")),
        "block",
        num_buckets,
    )
    block_terms = checkpoint(
        vectors.selectExpr("block", "explode(entries.term) AS term").distinct()
    )
    assignments = vectors.selectExpr(
        "id", "block", f"int(pmod(id, {num_themes})) AS theme", "0D AS fit"
    )
    assignment_checkpointer = IterativeCheckpointer(weights.sparkSession)
    sums_checkpointer = IterativeCheckpointer(weights.sparkSession)
    cohesion = 0.0
    while True:
        assignments = _reseed_empty_themes(
            assignments, num_themes, assignment_checkpointer
        )
        sums, norms = _theme_sums(vectors, assignments, num_themes, sums_checkpointer)
        if sum(norms) <= (1 + TOLERANCE) * cohesion:
            break
        assignments = _reassign_themes(
            assignments, _dot_products(vectors, block_terms, sums, num_themes), norms
        )
        cohesion = sum(norms)
    centroids = sums.selectExpr("posexplode(sums) AS (theme, total)", "term").where(
        "total > 0"
    )
    centroids = centroids.select(
        "theme", "term", (F.col("total") / F.lit(norms)[F.col("theme")]).alias("weight")
    )
    return (
        lookup(
            listings.select("id", "url"), assignments.select("id", "theme"), ["id"]
        ).drop("id"),
        centroids,
    )


def assign_themes(centroids: DataFrame, weights: DataFrame) -> DataFrame:
    """Return `(url, theme)` by nearest stored centroid, for new listings that share a term with any centroid."""
    grouped = lookup(
        weights, centroids.withColumnRenamed("weight", "pull"), ["term"], "inner"
    ).groupBy("url", "theme")
    return first_per_key(
        grouped.agg(F.expr("sum(weight * pull) AS fit")), ["url"], ["-fit", "theme"]
    ).drop("fit")


def top_terms(centroids: DataFrame, k: int = 10) -> DataFrame:
    """Return the `k` highest-weight terms for each theme."""
    return top_k(centroids, [F.desc("weight"), "term"], k, per=["theme"])


def _unit_vectors(weights: DataFrame) -> DataFrame:
    """Return unit vectors `(url, id, entries)`. Listings with the same terms in the same proportions share an `id`."""
    aggregated = weights.groupBy("url").agg(
        F.expr("sort_array(collect_list(struct(term, tf, weight))) AS terms"),
        F.expr("sqrt(sum(weight * weight)) AS length"),
        F.expr("max(tf) AS most"),
    )
    return aggregated.selectExpr(
        "url",
        "xxhash64(transform(terms, entry -> struct(entry.term, entry.tf / most))) AS id",
        "transform(terms, entry -> struct(entry.term, entry.weight / length AS weight)) AS entries",
    )


def _reseed_empty_themes(
    assignments: DataFrame, num_themes: int, checkpointer: IterativeCheckpointer
) -> DataFrame:
    """Checkpoint the assignments, reseeding each empty theme with one of the vectors least similar to their own theme."""
    while True:
        assignments, metrics = checkpointer.advance(
            assignments, used="collect_set(theme)", vectors="count(*)"
        )
        empty_themes = sorted(set(range(num_themes)) - set(metrics["used"]))[
            : metrics["vectors"] - len(metrics["used"])
        ]
        if not empty_themes:
            return assignments
        outlier_ids = [
            row.id
            for row in assignments.select("id", "fit")
            .orderBy("fit", "id")
            .take(len(empty_themes))
        ]
        new_theme = F.try_element_at(
            F.map_from_arrays(
                F.lit(outlier_ids).cast("ARRAY<BIGINT>"), F.lit(empty_themes)
            ),
            "id",
        )
        assignments = assignments.withColumns(
            {
                "theme": F.coalesce(new_theme, "theme"),
                "fit": F.nvl2(new_theme, F.lit(math.inf), "fit"),
            }
        )


def _theme_sums(
    vectors: DataFrame,
    assignments: DataFrame,
    num_themes: int,
    checkpointer: IterativeCheckpointer,
) -> tuple[DataFrame, list[float]]:
    """Return `(term, sums)` with each term's total weight per theme, and the L2 norm of each theme's sum vector."""

    def sum_block(block: pa.Table, block_assignments: pa.Table) -> pa.Table:
        row_indices, terms, weights = _flatten_vectors(block)
        row_themes = (
            block_assignments["theme"]
            .take(pc.index_in(block["id"], block_assignments["id"].combine_chunks()))
            .to_numpy()
        )
        encoded_terms = terms.dictionary_encode()
        flat_indices = (
            encoded_terms.indices.to_numpy().astype(np.int64) * num_themes
            + row_themes[row_indices]
        )
        totals = np.bincount(
            flat_indices,
            block["copies"].to_numpy()[row_indices] * weights,
            len(encoded_terms.dictionary) * num_themes,
        )
        return pa.table(
            {
                "term": encoded_terms.dictionary,
                "sums": _to_list_array(totals, num_themes),
            }
        )

    partial_sums = _cogroup_by_block(vectors, assignments.drop("fit")).applyInArrow(
        sum_block, "term STRING, sums ARRAY<DOUBLE>"
    )
    sum_exprs = ", ".join(f"sum(sums[{theme}])" for theme in range(num_themes))
    sums = partial_sums.groupBy("term").agg(F.expr(f"array({sum_exprs}) AS sums"))
    norm_exprs = ", ".join(
        f"sqrt(coalesce(sum(sums[{theme}] * sums[{theme}]), 0))"
        for theme in range(num_themes)
    )
    sums, metrics = checkpointer.advance(sums, lengths=f"array({norm_exprs})")
    return sums, list(metrics["lengths"])


def _dot_products(
    vectors: DataFrame, block_terms: DataFrame, sums: DataFrame, num_themes: int
) -> DataFrame:
    """Return `(id, copies, products)` with the dot product of each vector and every theme's sum vector.

    `block_terms` holds the distinct terms of each block.
    """

    def multiply_block(block: pa.Table, term_sums: pa.Table) -> pa.Table:
        row_indices, terms, weights = _flatten_vectors(block)
        term_indices = pc.index_in(terms, term_sums["term"].combine_chunks()).to_numpy()
        sums_by_theme = (
            pc.list_flatten(term_sums["sums"])
            .to_numpy()
            .reshape(-1, num_themes)
            .T.copy()
        )
        products = np.column_stack(
            [
                np.bincount(row_indices, weights * theme_sum[term_indices], len(block))
                for theme_sum in sums_by_theme
            ]
        )
        return block.select(["id", "copies"]).append_column(
            "products", _to_list_array(products.ravel(), num_themes)
        )

    # Force a sort-merge join; otherwise Spark would rebroadcast the small side on every iteration.
    block_term_sums = block_terms.join(sums.hint("merge"), "term")
    return _cogroup_by_block(vectors, block_term_sums).applyInArrow(
        multiply_block, "id BIGINT, copies BIGINT, products ARRAY<DOUBLE>"
    )


def _cogroup_by_block(vectors: DataFrame, other_df: DataFrame) -> PandasCogroupedOps:
    return vectors.groupBy("block").cogroup(other_df.groupBy("block"))


def _flatten_vectors(block: pa.Table) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return the row index, term and weight of every vector entry in a block."""
    entries = block["entries"].combine_chunks()
    terms, weights = entries.flatten().flatten()
    return entries.value_parent_indices().to_numpy(), terms, weights.to_numpy()


def _to_list_array(values: np.ndarray, length: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, length, dtype=np.int32), values
    )


def _reassign_themes(
    assignments: DataFrame, products: DataFrame, norms: list[float]
) -> DataFrame:
    products = products.withColumn("lengths", F.lit(norms))
    # A vector that is the only member of its theme keeps its assignment.
    leave_one_out_sq_norm = "lengths[other] * lengths[other] - 2 * copies * product + double(copies) * copies"
    cosines = f"""transform(products, (product, other) -> CASE
        WHEN other != theme THEN coalesce(try_divide(product, lengths[other]), 0)
        WHEN {leave_one_out_sq_norm} < 0.5 THEN 2
        ELSE greatest(product - copies, 0) / sqrt({leave_one_out_sq_norm}) + 1e-9 END)"""
    scored = with_columns_once(
        assignments.join(products.hint("merge"), "id"), cosines=F.expr(cosines)
    )
    nearest_theme = "int(array_position(cosines, array_max(cosines))) - 1 AS theme"
    return scored.selectExpr("id", "block", nearest_theme, "array_max(cosines) AS fit")
