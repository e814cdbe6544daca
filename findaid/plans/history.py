"""Jobs that track changes between daily snapshots."""

from pyspark.sql import DataFrame, SparkSession

from findaid.operators import history
from findaid.sources.store import Store
from findaid.sources.tables import read_table
from findaid.sources.workspace import resolve_output_dir


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patterns that were added, removed or edited between consecutive snapshots."""
    tracked_columns = [
        "name",
        "notes",
        "pattern_attributes",
        "pattern_categories",
        "permalink",
    ]
    return history.detect_daily_changes(
        read_table(spark, data_dir, "pattern_snapshots"), "pattern_id", tracked_columns
    )


def repo_history_merge(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge new repository snapshots into the stored version history of descriptions, READMEs and topics."""
    store = Store(spark, f"{resolve_output_dir(spark, target)}/repo_history")
    snapshots = read_table(spark, data_dir, "repo_snapshots").selectExpr(
        "*", "sha2(readme, 256) AS readme_sha256"
    )
    versions = history.VersionHistory(
        store, "url", ["description", "readme_sha256", "topics"]
    )
    return versions.catch_up(snapshots).drop("readme_sha256")


def trending_listings(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Rank repositories by stars gained per day and things by likes gained per day."""
    repos = read_table(spark, data_dir, "repo_snapshots").selectExpr(
        "'repos' AS provider",
        "url",
        "stargazer_count AS count",
        "snapshot_date",
        "row_id",
    )
    things = read_table(spark, data_dir, "thing_snapshots").selectExpr(
        "'things' AS provider",
        "public_url AS url",
        "like_count AS count",
        "snapshot_date",
        "row_id",
    )
    ranked = history.rank_fastest_growing(repos.unionByName(things), limit)
    return ranked.selectExpr(
        "provider", "rank", "url", "first_date", "last_date", "gain", "daily_gain"
    )
