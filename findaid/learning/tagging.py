"""Tag suggestion based on a listing's words.

The model consists of two tables. `priors` holds the fraction of training listings with each candidate tag. `gains`
holds the increase over that prior for each term that co-occurs with a tag far more often than by chance. A listing's
tag score is the prior plus its terms' gains. Training and scoring use only counts and joins, at any vocabulary size.
"""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.operators.ordering import top_k
from findaid.operators.relational import lookup, union_by_name
from findaid.search.analyzer import Analyzer
from findaid.sources.store import Store, Table

MAX_CANDIDATE_TAGS = 100
# Minimum z-score: a term-tag co-occurrence count must exceed its expected value by this many standard deviations.
MIN_SURPRISE = 2.5
# Pseudocount, in listings, that smooths each term's estimate toward the prior.
SMOOTHING = 50

PRIORS, GAINS = Table("priors"), Table("gains")


def with_words(listings: DataFrame) -> DataFrame:
    """Add `words`, the model's only feature column: the distinct stems of the name and description."""
    return listings.withColumn(
        "words", Analyzer().terms(F.concat_ws(" ", "name", "description"))
    )


@dataclass(frozen=True)
class TagModel:
    """A tag model: `priors (tag, prior, rank)`, with at most `MAX_CANDIDATE_TAGS` rows, and `gains (term, tag, gain)`."""

    priors: DataFrame
    gains: DataFrame

    @classmethod
    def train(cls, examples: DataFrame, path: str) -> Self:
        """Train on listings with `words` and a set of `tags`, and save the model to `path`."""
        tag_counts = examples.selectExpr("explode(tags) AS tag").groupBy("tag").count()
        top_tags = top_k(tag_counts, [F.desc("count"), "tag"], MAX_CANDIDATE_TAGS)
        tag_priors = top_tags.selectExpr(
            "tag", f"count / {max(examples.count(), 1)} AS prior", "rank"
        )
        doc_frequencies = (
            examples.selectExpr("explode(words) AS term")
            .groupBy("term")
            .agg(F.expr("count(*) AS df"))
        )
        with Store(examples.sparkSession, path).change() as transaction:
            priors = transaction.replace(PRIORS, tag_priors)
            tagged = examples.selectExpr("words", "explode(tags) AS tag").join(
                F.broadcast(priors), "tag"
            )
            pairs = tagged.selectExpr("explode(words) AS term", "tag", "prior")
            cooccurrences = (
                pairs.groupBy(*pairs.columns)
                .agg(F.expr("count(*) AS together"))
                .filter("together > 1")
            )
            gains = (
                lookup(cooccurrences, doc_frequencies, ["term"])
                .filter(f"together - df * prior > {MIN_SURPRISE} * sqrt(df * prior)")
                .selectExpr(
                    "term",
                    "tag",
                    f"(together - df * prior) / (df + {SMOOTHING}) AS gain",
                )
            )
            return cls(priors, transaction.replace(GAINS, gains))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the model that `train` saved to `path`."""
        store = Store(spark, path)
        return cls(store.read(PRIORS), store.read(GAINS))

    def most_common(self, k: int) -> list[str]:
        """Return the `k` most frequent tags, the baseline suggestion for any listing."""
        return [row.tag for row in self.priors.orderBy("rank").take(k)]

    def suggest(self, listings: DataFrame, k: int = 3) -> DataFrame:
        """Return `(url, rank, tag)` for the `k` most likely tags per listing. Expects the output of `with_words`."""
        term_gains = (
            listings.selectExpr("url", "explode(words) AS term")
            .join(self.gains, "term")
            .drop("term")
        )
        # Gains are positive, so a tag with no matching terms can only be in the top k if it is among the k most common.
        fallback = listings.select(
            "url",
            F.explode(F.lit(self.most_common(k)).cast("array<string>")).alias("tag"),
        )
        total_gains = (
            union_by_name([term_gains, fallback])
            .groupBy("url", "tag")
            .agg(F.expr("coalesce(sum(gain), 0) AS gain"))
        )
        scored = total_gains.join(F.broadcast(self.priors.drop("rank")), "tag")
        return top_k(
            scored, [F.expr("-round(prior + gain, 9)"), "tag"], k, per=["url"]
        ).select("url", "rank", "tag")

    def quality(
        self, suggestions: DataFrame, tagged: DataFrame, k: int = 3
    ) -> dict[str, float | None]:
        """Return hit rates for the model and `most_common`: the fraction of `tagged` listings with a correct suggestion."""
        suggested_tags = suggestions.groupBy("url").agg(
            F.expr("collect_list(tag) AS offered")
        )
        joined = tagged.join(suggested_tags, "url").withColumn(
            "common", F.lit(self.most_common(k)).cast("array<string>")
        )
        metrics = joined.selectExpr(
            "count(*) AS rows",
            "avg(int(arrays_overlap(tags, offered))) AS hit_rate",
            "avg(int(arrays_overlap(tags, common))) AS baseline_hit_rate",
        )
        return metrics.first().asDict()
