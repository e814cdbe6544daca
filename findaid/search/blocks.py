"""Index storage format: numbered documents and posting blocks.

Documents are sorted by key and numbered, so a posting references its document by an integer instead of a URL, and
document numbers preserve key order. A *block* is a range of `2 ** BLOCK_BITS` numbers, the same for all terms.
A term has one row per block it occurs in, containing that block's `postings` and an upper bound on their weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BITS = 7


def assign_doc_numbers(documents: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort the documents by `keys` and assign each a `doc` number. Write the result before using the numbers.

    Numbers are consecutive within a file and each file starts a new block, so no second pass is needed to close gaps.
    """
    sorted_documents = documents.repartitionByRange(*keys).sortWithinPartitions(*keys)
    return sorted_documents.withColumn("doc", F.monotonically_increasing_id())


def listing_fingerprint(key: str) -> Column:
    """Return a one-byte hash of `key` as `mark`, or null if the key is null.

    Documents with different fingerprints are guaranteed to be different listings, which is all a search needs to
    confirm that it has enough results.
    """
    return F.when(
        F.col(key).isNotNull(), F.shiftright(F.hash(key), 24).cast("tinyint")
    ).alias("mark")


def build_posting_blocks(postings: DataFrame, impact: Column) -> DataFrame:
    """Group postings `(term, doc, mark, ...)` into `(term, block, postings, best_impact, best_mark)`, sorted by term.

    `impact` is a posting's weight without the IDF factor. A single shuffle both groups and orders the blocks,
    and a frequent term's blocks can span multiple tasks.
    """
    value_columns = [
        column for column in postings.columns if column not in ("term", "doc", "mark")
    ]
    slot = F.expr(f"tinyint(doc % {2**BLOCK_BITS}) AS slot")
    block_postings = postings.select(
        "term",
        F.shiftright("doc", BLOCK_BITS).alias("block"),
        slot,
        "mark",
        *value_columns,
    )
    blocks = block_postings.repartitionByRange("term", "block").groupBy("term", "block")
    return blocks.agg(
        F.sort_array(F.collect_list(F.struct("slot", *value_columns))).alias(
            "postings"
        ),
        F.max(impact).alias("best_impact"),
        F.max_by("mark", impact).alias("best_mark"),
    ).sortWithinPartitions("term", "block")


def explode_postings(blocks: DataFrame) -> DataFrame:
    """Explode blocks into postings, reversing `build_posting_blocks`. Other block columns repeat on each posting."""
    exploded = blocks.drop("best_impact", "best_mark").selectExpr(
        "* EXCEPT (postings)", "inline(postings)"
    )
    return exploded.selectExpr(
        "* EXCEPT (slot)", f"shiftleft(block, {BLOCK_BITS}) + slot AS doc"
    )
