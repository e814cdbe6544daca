"""Text analysis for the two search profiles, which differ in tokenization and BM25 scaling."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from findaid.functions import text
from findaid.operators.relational import with_columns_once
from findaid.sources.tables import read_stop_words

# BM25's term saturation and length normalization (Robertson and Zaragoza, 2009).
K1 = 1.2
B = 0.75

Profile = Literal["keyword", "web"]

_TOKENIZERS = {"keyword": text.keyword_tokens, "web": text.web_tokens}


@dataclass(frozen=True)
class Analyzer:
    """Converts text to terms. An index stores its analyzer so that queries are analyzed the same way."""

    profile: Profile = "keyword"
    stop_words: Sequence[str] = ()
    stemming: bool = True

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, profile: Profile = "keyword"
    ) -> Self:
        """Create an analyzer for `profile` with the stop words from `data_dir`."""
        return cls(profile, read_stop_words(spark, data_dir))

    def with_tokens(self, df: DataFrame, column: str) -> DataFrame:
        """Add the text's unstemmed `tokens`, in order, and the number of stop words removed (`stopped`)."""
        tokenized = with_columns_once(df, _all=_TOKENIZERS[self.profile](column))
        filtered = with_columns_once(
            tokenized, tokens=text.remove_words("_all", self.stop_words)
        )
        return filtered.selectExpr(
            "* EXCEPT (_all)", "size(_all) - size(tokens) AS stopped"
        )

    def each_token(self, df: DataFrame, column: str) -> DataFrame:
        """Explode the text into one row per unstemmed `token`, excluding stop words."""
        tokens = df.select(
            "*", F.explode(_TOKENIZERS[self.profile](column)).alias("token")
        )
        return tokens.filter(f"NOT {text.sql_in_list('token', self.stop_words)}")

    def term_counts(self, column: Column | str) -> Column:
        """Return the text's distinct terms as an array of (term, tf) structs; empty for null input."""
        return text.term_counts(
            _TOKENIZERS[self.profile](column), self.stop_words, self.stemming
        )

    def terms(self, column: Column | str) -> Column:
        """Return the text's distinct terms in no particular order; empty for null input."""
        return self.term_counts(column)["term"]

    def with_terms(self, df: DataFrame, column: str = "description") -> DataFrame:
        """Add the text's `terms`, as returned by `term_counts`, and the document length in terms (`dl`)."""
        return with_columns_once(df, terms=self.term_counts(column)).withColumn(
            "dl", text.total_count("terms")
        )

    def stem(self, token: Column) -> Column:
        """Stem a single lowercase token if stemming is enabled."""
        return text.porter_stem(token) if self.stemming else token

    def idf(self, n_docs: int) -> Column:
        """Compute the inverse document frequency from the `df` column. The result is always positive."""
        return F.expr(
            f"{'ln' if self.profile == 'web' else 'log10'}(1 + ({n_docs} - df + 0.5D) / (df + 0.5D))"
        )

    def weight(self, n_docs: int, impact: Column) -> Column:
        """Compute the BM25 weight from `impact` and the `df` column. Web weights are rounded to three decimals."""
        weight = self.idf(n_docs) * impact
        return F.round(weight, 3) if self.profile == "web" else weight


def bm25_impact(avgdl: float) -> Column:
    """Compute the term-frequency component of BM25 (the weight without IDF) from a posting's `tf` and `dl`."""
    return F.expr(
        f"tf * {K1 + 1}D / (tf + {K1}D * ({1 - B}D + {B}D * dl / {avgdl!r}D))"
    )
