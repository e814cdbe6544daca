"""The frontier of a running crawl, updated incrementally from each round's responses instead of fully recomputed.

A round sends every pending request and none that has already landed, so it never replaces a response. Any new pending
request must therefore derive from that round's responses. Only a few keys from earlier rounds are needed, and these
are tracked in an append-only state table, the *ledger*:

| `entry` | `key` | Prevents |
| --- | --- | --- |
| `request` | a request that has landed or was sent, or a thing's detail URL | sending a duplicate request |
| `repo_page` | the facet of a repository page, with its two cursors | cursor loops, or exceeding the page limit |
| `pattern_id` | a pattern that has a detail record | requesting it again |
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from findaid.functions.urls import strip_query
from findaid.operators import frontier
from findaid.operators.providers import extract_pattern_details, extract_pattern_hits
from findaid.operators.relational import ROW_BYTES, broadcast_below_limit, union_by_name
from findaid.sources.endpoints import REPO_SEARCH, THING_DETAIL
from findaid.sources.responses import (
    REQUEST_KEY_COLUMNS,
    filter_by_provider,
    select_endpoint_pages,
)
from findaid.sources.workspace import (
    AppendOnlyCheckpoint,
    IterativeCheckpointer,
    checkpoint_with_metrics,
    observe_metrics,
)


class IncrementalFrontier:
    """Tracks the `requests` to send next, starting from the `pending_requests` of the `current` responses.

    `undetailed` holds the result of `find_patterns_without_details` over all responses so far. Both DataFrames are
    checkpointed and stay valid until the next round.
    """

    def __init__(
        self,
        facets: DataFrame,
        current: DataFrame,
        per_page: int = frontier.THINGS_PER_PAGE,
    ):
        self._facets, self._per_page = facets, per_page
        self._plans = IterativeCheckpointer(facets.sparkSession)
        self._backlogs = IterativeCheckpointer(facets.sparkSession)
        self.undetailed, _ = self._backlogs.advance(
            frontier.find_patterns_without_details(
                filter_by_provider(current, "patterns")
            )
        )
        self.requests, _ = self._plans.advance(
            frontier.pending_requests(facets, current, per_page, self.undetailed)
        )
        self._ledger = AppendOnlyCheckpoint(
            _build_ledger_entries(current, current).drop("kind"), "entry", "provider"
        )

    def advance(self, answers: DataFrame) -> None:
        """Plan the next round after all `requests` have been sent.

        `answers` holds the usable responses, decoded, and is read several times. The new `requests` are the
        `pending_requests` of all responses so far, excluding those already sent in any round.
        """
        entries, observation = observe_metrics(
            _build_ledger_entries(self.requests, answers),
            on_patterns="any(provider = 'patterns')",
            pattern_searches="any(provider = 'patterns' AND kind = 'search')",
            facet_bytes="coalesce(sum(IF(entry = 'repo_page', octet_length(to_json(struct(key))), 0)), 0)",
        )
        self._ledger.append(entries.drop("kind"))

        facet_keys = select_endpoint_pages(
            filter_by_provider(answers, "repos"), REPO_SEARCH
        ).selectExpr("facet AS key")
        repo_pages = self._listed(
            "repo_page", ["repos"], facet_keys, observation.get["facet_bytes"]
        )
        cursors = frontier.find_unfollowed_cursors(
            self._facets, repo_pages.withColumnRenamed("key", "facet")
        )
        thing_responses = filter_by_provider(answers, "things")
        thing_pages = frontier.plan_thing_pages(
            self._facets, thing_responses, self._per_page, answered_only=True
        )
        # Without pattern activity in this round, the batches would repeat those that were just sent.
        pattern_responses = filter_by_provider(answers, "patterns")
        has_searches = observation.get["pattern_searches"]
        backlog = (
            self._still_undetailed(pattern_responses, has_searches)
            if observation.get["on_patterns"]
            else None
        )

        follow_ups = frontier.plan_follow_up_requests(
            answers, cursors, thing_pages, backlog
        )
        candidates = frontier.deduplicate_pending_requests(follow_ups)
        candidates, metrics = checkpoint_with_metrics(
            candidates, bytes=ROW_BYTES, providers="collect_set(provider)"
        )
        keys = candidates.selectExpr("provider", "request_key AS key")
        sent = self._listed("request", metrics["providers"], keys, metrics["bytes"])
        unsent = candidates.join(
            sent.selectExpr("provider", "key AS request_key"),
            REQUEST_KEY_COLUMNS,
            "left_anti",
        )
        self.requests, _ = self._plans.advance(unsent)

    def _still_undetailed(self, answers: DataFrame, has_searches: bool) -> DataFrame:
        """Update and return the backlog of patterns without details.

        Patterns that a provider doesn't return stay in the backlog and are rebatched with those found later.
        No pattern in the backlog has an earlier detail record, so only a round with new searches needs the ledger.
        """
        if has_searches:
            candidates = (
                union_by_name([self.undetailed, extract_pattern_hits(answers)])
                .select("pattern_id")
                .distinct()
            )
            candidates, metrics = checkpoint_with_metrics(
                candidates.selectExpr("*", "string(pattern_id) AS key"), bytes=ROW_BYTES
            )
            with_details = self._listed(
                "pattern_id", ["patterns"], candidates.select("key"), metrics["bytes"]
            )
            backlog = candidates.join(with_details, "key", "left_anti")
        else:
            with_details = extract_pattern_details(answers).select("pattern_id")
            backlog = self.undetailed.join(with_details, "pattern_id", "left_anti")
        self.undetailed, _ = self._backlogs.advance(backlog.select("pattern_id"))
        return self.undetailed

    def _listed(
        self, entry_type: str, providers: list[str], keys: DataFrame, key_bytes: int
    ) -> DataFrame:
        """Return ledger entries matching the type, providers and keys. If `keys` is small, the ledger isn't shuffled."""
        entries = self._ledger.rows.filter(
            (F.col("entry") == entry_type) & F.col("provider").isin(providers)
        )
        return entries.join(
            broadcast_below_limit(keys, key_bytes), keys.columns, "left_semi"
        )


def _build_ledger_entries(requests: DataFrame, answers: DataFrame) -> DataFrame:
    """Build the ledger entries for requests and their responses, including each request's `kind`."""
    repos = select_endpoint_pages(filter_by_provider(answers, "repos"), REPO_SEARCH)
    patterns = extract_pattern_details(
        filter_by_provider(answers, "patterns"), "provider"
    )
    things = select_endpoint_pages(
        filter_by_provider(answers, "things"), THING_DETAIL
    ).withColumn("key", strip_query("request_url"))
    return union_by_name(
        [
            requests.selectExpr(
                "'request' AS entry", "provider", "request_key AS key", "kind"
            ),
            # A URL that equals its request key already has an entry.
            things.filter("NOT key <=> request_key").selectExpr(
                "'request' AS entry", "provider", "key"
            ),
            repos.selectExpr(
                "'repo_page' AS entry",
                "provider",
                "facet AS key",
                "after_cursor",
                "next_cursor",
            ),
            patterns.selectExpr(
                "'pattern_id' AS entry", "provider", "string(pattern_id) AS key"
            ),
        ]
    )
