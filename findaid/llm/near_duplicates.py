"""Near-duplicate detection using SuperMinHash, LSH banding, exact Jaccard verification and union-find.

No step materializes all pairs in a bucket or group:

1. Documents with identical shingle sets are represented by their minimum id.
2. Overlapping buckets are merged into neighborhoods, so each text is shuffled about once rather than once per band.
3. Each neighborhood is partitioned into tiles of bounded size. A task verifies one tile and returns a spanning forest.
4. The most central document of a large neighborhood (the anchor) is replicated to every tile, which links most members
   in one pass. Only unanchored members are compared across tiles, unless they have too many unique shingles to match.
5. If many unanchored members remain, the neighborhood contains several distinct clusters. It is split by its members'
   rarest shingles, which preserves every link, and steps 2 to 4 run once more on the resulting buckets.
6. The forests are merged by star contraction.

Every pair of documents sharing a bucket is therefore verified, already connected, or provably below the threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from findaid.llm.batches import to_list_array, parent_indices, text_chunks, text_slices
from findaid.llm.columns import unique_column_name
from findaid.llm.rare_shingles import rare_shingle_buckets
from findaid.llm.set_links import find_similar_pairs, union_find
from findaid.llm.superminhash import (
    compute_band_keys,
    build_shingle_sets,
    compute_signatures,
)
from findaid.operators.graph import connected_components
from findaid.operators.relational import broadcast_if_small, lookup
from findaid.session import run_concurrently
from findaid.sources.workspace import checkpoint, checkpoint_with_metrics

# Approximate costs of counting a text's shingles and of ranking them by rarity, relative to sending it to one tile.
_COUNTING_COST, _RANKING_COST = 4, 16


@dataclass(frozen=True)
class DedupConfig:
    """Settings for near-duplicate detection.

    Documents are linked if their sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.
    A pair with similarity `s` shares no bucket with probability at most `(1 - s ** rows) ** bands`: by default 2e-5 at
    0.75, and 1e-7 at 0.8. A tile holds about `tile_documents` documents or `tile_shingles` shingles, and a task
    compares at most two tiles. Tile sizes don't affect the results.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 40
    rows: int = 5
    tile_documents: int = 200
    tile_shingles: int = 400_000


def near_duplicate_groups(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Return `(doc_id, n_shingles, component_id, kept, n_rows)` for each id in `docs (doc_id, text)`.

    `component_id` is the minimum id in the connected component, and `kept` marks that document. A text that is null or
    has no words has no shingles and forms its own group. Rows sharing an id are treated as one document, with the links
    of all its texts and the shingle count of the largest; `n_rows` counts those rows. Rows with a null id and extra
    columns are ignored. Shingles are compared by 64-bit hash.
    """
    texts = docs.filter("doc_id IS NOT NULL").selectExpr(
        "bigint(doc_id) AS doc_id", "text"
    )
    sketches = checkpoint(_compute_sketches(texts, config))
    distinct_sets = sketches.filter("n_shingles > 0").groupBy(
        "fingerprint", "n_shingles"
    )
    distinct_sets = distinct_sets.agg(
        F.expr("min(doc_id) AS doc_id"),
        F.expr("count(*) AS copies"),
        F.expr("first(bands) AS bands"),
    )
    distinct_sets = checkpoint(distinct_sets)

    (documents, same_id_links), verified_links = run_concurrently(
        docs.sparkSession,
        lambda: _select_representatives(sketches, distinct_sets),
        lambda: _verified_links(texts, distinct_sets, config),
    )
    links = (
        verified_links
        if same_id_links is None
        else verified_links.unionByName(same_id_links)
    )
    roots = broadcast_if_small(
        connected_components(links.filter("src != dst")).withColumnRenamed(
            "node", "representative"
        )
    )
    grouped = lookup(documents, roots, ["representative"])
    grouped = grouped.withColumn("component_id", F.coalesce("root", "representative"))
    return grouped.selectExpr(
        "doc_id",
        "n_shingles",
        "component_id",
        "doc_id = component_id AS kept",
        "n_rows",
    )


def drop_near_duplicates(
    docs: DataFrame, config: DedupConfig = DedupConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the minimum id in each near-duplicate group and preserving all columns.

    If several rows share a kept id, the one whose text sorts first is retained. All rows with a null id are retained.
    """
    group_col = unique_column_name(docs, "group")
    groups = near_duplicate_groups(docs, config).filter("NOT kept OR n_rows > 1")
    affected_ids = broadcast_if_small(
        groups.select(F.struct("doc_id", "kept").alias(group_col))
    )
    same_id = F.col("doc_id") == F.col(group_col)["doc_id"]
    unaffected_docs = docs.join(affected_ids, same_id, "left_anti")
    if (duplicate_ids := affected_ids.filter(F.col(group_col)["kept"])).isEmpty():
        return unaffected_docs
    first_row = F.min_by(F.struct("*"), F.struct(F.isnull("text"), "text")).alias(
        group_col
    )
    return unaffected_docs.union(
        docs.join(duplicate_ids, same_id, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select(f"{group_col}.*")
    )


def _compute_sketches(texts: DataFrame, config: DedupConfig) -> DataFrame:
    """Compute the size, 128-bit fingerprint and LSH band keys of each row's shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sizes, shingles = build_shingle_sets(chunk["text"], config.shingle_words)
            keys = compute_band_keys(
                compute_signatures(sizes, shingles, config.bands * config.rows),
                config.rows,
            )
            fingerprints = [
                xxhash.xxh3_128_digest(shingle_set)
                for shingle_set in np.split(shingles, np.cumsum(sizes)[:-1])
            ]
            bands = to_list_array(np.full(len(chunk), config.bands), keys.ravel())
            columns = [chunk["doc_id"], sizes, fingerprints, bands]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "fingerprint", "bands"]
            )

    return texts.mapInArrow(
        sketch_batches,
        "doc_id BIGINT, n_shingles BIGINT, fingerprint BINARY, bands ARRAY<BIGINT>",
    )


def _select_representatives(
    sketches: DataFrame, distinct_sets: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Map each document to its representative, the minimum id with the same shingle set.

    Also return links between the representatives of any id with multiple sets, or None if there are no such ids.
    """
    duplicate_sets = broadcast_if_small(
        distinct_sets.filter("copies > 1").selectExpr(
            "fingerprint", "doc_id AS original"
        )
    )
    rows = lookup(sketches.drop("bands"), duplicate_sets, ["fingerprint"])
    rows = rows.withColumn("original", F.coalesce("original", "doc_id"))
    documents = rows.groupBy("doc_id").agg(
        F.expr("max(n_shingles) AS n_shingles"),
        F.expr("min(original) AS representative"),
        F.expr("count(*) AS n_rows"),
        F.expr("min(original) < max(original) AS several"),
    )
    documents, metrics = checkpoint_with_metrics(documents, several="count_if(several)")
    if not metrics["several"]:
        return documents, None
    versions = lookup(rows, documents.filter("several"), ["doc_id"], "inner")
    return documents, versions.selectExpr("original AS src", "representative AS dst")


def _verified_links(
    texts: DataFrame, distinct_sets: DataFrame, config: DedupConfig
) -> DataFrame:
    """Return `(src, dst)` links connecting all similar representatives that share a bucket."""
    members, has_multiple_tiles = _assign_tiles(
        distinct_sets.select(
            "doc_id", "n_shingles", F.explode("bands").alias("bucket")
        ),
        config,
    )
    # Join the full corpus once, so that later steps read only the texts of neighborhood members.
    texts = checkpoint(
        texts.join(broadcast_if_small(members.select("doc_id")), "doc_id", "left_semi")
    )
    return _build_spanning_forests(
        texts, members, has_multiple_tiles, config, may_split=True
    ).select("src", "dst")


def _assign_tiles(
    bucket_entries: DataFrame, config: DedupConfig
) -> tuple[DataFrame, bool]:
    """Return neighborhoods with their `anchor` and number of `tiles`, and whether any has multiple tiles."""
    members = _build_neighborhoods(bucket_entries)
    layout = members.groupBy("hood").agg(
        _tile_count(F.lit(True), config).alias("tiles"),
        F.expr("max_by(doc_id, struct(centrality, doc_id)) AS anchor"),
    )
    members, metrics = checkpoint_with_metrics(
        lookup(members, layout, ["hood"]), crowded="count_if(tiles > 1)"
    )
    return members, metrics["crowded"] > 0


def _build_spanning_forests(
    texts: DataFrame,
    members: DataFrame,
    has_multiple_tiles: bool,
    config: DedupConfig,
    may_split: bool,
) -> DataFrame:
    """Return verified links that connect every pair of similar `members` within a neighborhood."""
    assignments = members.selectExpr(
        *("hood", "doc_id", "doc_id = anchor AS is_anchor"),
        "explode(IF(doc_id = anchor, sequence(0L, tiles - 1), array(pmod(xxhash64(doc_id), tiles)))) AS tile",
    )
    forests = _verify_tiles(texts, assignments, config)
    if not has_multiple_tiles:
        return forests

    anchored = (
        forests.filter("anchored")
        .selectExpr("hood", "src AS doc_id", "anchored")
        .distinct()
    )
    candidates = lookup(
        members.filter("tiles > 1"), anchored, ["hood", "doc_id"]
    ).fillna(False, ["anchored"])
    candidates = checkpoint(
        candidates.select("hood", "doc_id", "n_shingles", "anchored")
    )
    if not (
        members_to_check := _oversized_neighborhoods(_COUNTING_COST, candidates, config)
    ).isEmpty():
        candidates = _prune_by_unique_shingles(
            texts, candidates, members_to_check, config
        )
        if (
            may_split
            and not (
                members_to_split := _oversized_neighborhoods(
                    _RANKING_COST, candidates, config
                )
            ).isEmpty()
        ):
            bucket_entries = rare_shingle_buckets(
                texts.join(members_to_split, "doc_id"),
                config.shingle_words,
                config.percent,
            )
            forests = forests.union(
                _build_spanning_forests(
                    texts,
                    *_assign_tiles(checkpoint(bucket_entries), config),
                    config,
                    may_split=False,
                )
            )
            candidates = candidates.join(
                members_to_split, ["hood", "doc_id"], "left_anti"
            )
    return forests.union(
        _verify_tiles(texts, _assign_tile_pairs(candidates, config), config)
    )


def _build_neighborhoods(bucket_entries: DataFrame) -> DataFrame:
    """Return `(hood, doc_id, n_shingles, centrality)`, with all entries of a `bucket` in the same neighborhood.

    Each bucket is assigned to the minimum id within two hops. The limit keeps chains of chance collisions from merging.
    """
    buckets = bucket_entries.groupBy("bucket").agg(
        F.expr("min(doc_id) AS least"), F.expr("count(*) AS size")
    )
    collisions = lookup(
        bucket_entries,
        broadcast_if_small(buckets.filter("size > 1")),
        ["bucket"],
        "inner",
    )
    collisions = collisions.groupBy("doc_id", "n_shingles").agg(
        F.expr("min(least) AS home"),
        F.expr("sum(size) AS centrality"),
        F.expr("collect_set(bucket) AS buckets"),
    )
    collisions = checkpoint(collisions).selectExpr(
        "* EXCEPT (buckets)", "explode(buckets) AS bucket"
    )
    neighborhoods = (
        collisions.groupBy("bucket")
        .agg(F.expr("min(home) AS hood"), F.expr("max(home) AS last"))
        .filter("hood < last")
    )
    members = lookup(
        collisions, broadcast_if_small(neighborhoods.drop("last")), ["bucket"]
    )
    members = members.withColumn("hood", F.coalesce("hood", "home"))
    return members.groupBy("hood", "doc_id").agg(
        *(F.max(name).alias(name) for name in ("n_shingles", "centrality"))
    )


def _tile_count(condition: Column, config: DedupConfig) -> Column:
    """Return the number of tiles needed for the members of a neighborhood that satisfy `condition`."""
    by_documents = F.count_if(condition) / config.tile_documents
    by_shingles = F.sum(F.when(condition, F.col("n_shingles"))) / config.tile_shingles
    return F.ceil(F.greatest(by_documents, by_shingles))


def _oversized_neighborhoods(
    max_tiles: int, members: DataFrame, config: DedupConfig
) -> DataFrame:
    """Return all members of neighborhoods whose unanchored members need more than `max_tiles` tiles."""
    tile_counts = members.groupBy("hood").agg(
        _tile_count(~F.col("anchored"), config).alias("loose")
    )
    return broadcast_if_small(
        lookup(members, tile_counts.filter(f"loose > {max_tiles}"), ["hood"], "inner")
    )


def _prune_by_unique_shingles(
    texts: DataFrame,
    members: DataFrame,
    members_to_check: DataFrame,
    config: DedupConfig,
) -> DataFrame:
    """Drop members with too many unique shingles to match any other, such as those that share only a passage.

    Unique shingles appear in no intersection, so the rest must make up at least `percent` of the set. They are counted
    only for `members_to_check`, where counting costs less than the comparisons it can save. Pruning doesn't change the
    resulting groups.
    """

    def aggregate_shingle_owners(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in text_chunks(batches):
            sizes, shingles = build_shingle_sets(chunk["text"], config.shingle_words)
            owners = {
                name: chunk[name].take(parent_indices(sizes))
                for name in ("hood", "doc_id")
            }
            grouped = pa.table({**owners, "shingle": shingles.view(np.int64)}).group_by(
                ["hood", "shingle"], False
            )
            yield from grouped.aggregate(
                [("doc_id", "min"), ("doc_id", "max")]
            ).to_batches()

    schema = "hood BIGINT, shingle BIGINT, doc_id_min BIGINT, doc_id_max BIGINT"
    shingle_owners = (
        texts.join(members_to_check, "doc_id")
        .mapInArrow(aggregate_shingle_owners, schema)
        .groupBy("hood", "shingle")
    )
    shingle_owners = shingle_owners.agg(
        F.expr("min(doc_id_min) AS doc_id"), F.expr("max(doc_id_max) AS last")
    )
    unique_counts = (
        shingle_owners.filter("doc_id = last")
        .groupBy("hood", "doc_id")
        .agg(F.expr("count(*) AS own"))
    )
    versions = texts.select("doc_id").join(members_to_check, "doc_id", "left_semi")
    versions = versions.groupBy("doc_id").agg(F.expr("count(*) AS n_rows"))
    member_stats = members.join(unique_counts, ["hood", "doc_id"], "left").join(
        versions, "doc_id", "left"
    )
    can_match = f"n_rows > 1 OR 100 * (n_shingles - coalesce(own, 0)) >= {config.percent} * n_shingles"
    return checkpoint(member_stats.filter(can_match).drop("own", "n_rows"))


def _assign_tile_pairs(members: DataFrame, config: DedupConfig) -> DataFrame:
    """Assign members to tile pairs so that each unanchored member is compared once with every other member."""
    layout = members.groupBy("hood").agg(
        _tile_count(~F.col("anchored"), config).alias("loose"),
        F.greatest(_tile_count(F.col("anchored"), config), F.lit(1)).alias("settled"),
    )
    assignments = lookup(
        members, layout.filter("loose > 0"), ["hood"], "inner"
    ).selectExpr(
        *("hood", "doc_id"),
        "IF(anchored, loose + pmod(xxhash64(doc_id), settled), pmod(xxhash64(doc_id), loose)) AS own",
        "explode(sequence(0L, IF(anchored, loose, loose + settled) - 1)) AS other",
    )
    pair_key = "shiftleft(least(own, other), 32) + greatest(own, other) AS tile"
    return assignments.filter("own != other").selectExpr(
        "hood", "doc_id", "false AS is_anchor", pair_key
    )


def _verify_tiles(
    texts: DataFrame, assignments: DataFrame, config: DedupConfig
) -> DataFrame:
    """Return `(hood, src, dst, anchored)`, mapping each linked document to its component's minimum id within a tile."""

    def build_tile_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id").combine_chunks()
        ids = tile["doc_id"].to_numpy()
        tile_texts = tile["text"].chunk(0)
        parts = [
            build_shingle_sets(tile_texts[text_slice], config.shingle_words)
            for text_slice in text_slices(tile_texts)
        ]
        sizes, shingles = map(np.concatenate, zip(*parts, strict=True))
        roots = union_find(
            len(ids), *find_similar_pairs(sizes, shingles, config.percent)
        )
        anchored = np.isin(roots, roots[tile["is_anchor"].to_numpy()])
        links = pa.table(
            {"hood": tile["hood"], "src": ids, "dst": ids[roots], "anchored": anchored}
        )
        return links.filter(anchored | (ids != ids[roots]))

    tiles = texts.join(broadcast_if_small(assignments), "doc_id").groupBy(
        "hood", "tile"
    )
    return checkpoint(
        tiles.applyInArrow(
            build_tile_forest, "hood BIGINT, src BIGINT, dst BIGINT, anchored BOOLEAN"
        )
    )
