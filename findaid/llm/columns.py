"""Column helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with any column in `df`."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def word_count(text_col: str = "text") -> Column:
    """Count the words in a column, returning 0 for null."""
    return F.coalesce(F.regexp_count(text_col, F.lit(WORD)), F.lit(0)).cast("bigint")
