"""Send planned requests from the executors, within each provider's rate limit.

The caller supplies the HTTP client and credentials. A provider's requests are partitioned into one task (*lane*) per
allowed connection, and each lane throttles itself, so the total rate is bounded regardless of cluster size.
Requests are sent in batches (*waves*), each appended to the log before the next begins. A lost executor or an
interrupted job repeats at most one batch, and only one run of it is stored. Leave `spark.speculation` off for this job.
"""

import json
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import accumulate, islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from findaid.operators.ordering import with_row_number
from findaid.sources.tables import SCHEMAS
from findaid.sources.workspace import (
    checkpoint,
    checkpoint_with_metrics,
    observe_metrics,
)


class Request(NamedTuple):
    """A request for a client to send. Repository searches share one `url` and differ in `facet` and `after_cursor`."""

    provider: str
    kind: str
    request_key: str
    url: str
    facet: str | None
    after_cursor: str | None
    context: Any = None


LOGGED_FIELDS = Request._fields[:-1]


class Response(NamedTuple):
    """An HTTP response. Clients raise TimeoutError or another OSError if no response is received."""

    status_code: int | None
    body: str | None


Client = Callable[[Request], Response]


@dataclass(frozen=True)
class RateLimitPolicy:
    """A provider's rate limit and retry settings: at most `lanes` requests every `pause` seconds."""

    lanes: int = 1
    pause: float = 1.0
    max_attempts: int = 5
    first_backoff: float = 2.0


@dataclass(frozen=True)
class Connection:
    """The client factory and settings used to send requests to providers.

    `connect` opens one client per lane. A provider without a policy gets its own lane with the default policy.
    `prepare` may add a `context` column to the requests, which is passed to the client but not logged. If requests
    are free to repeat, set `in_waves=False` to disable batching; `prepare` then runs once for all of them.
    """

    connect: Callable[[], Client]
    policies: Mapping[str, RateLimitPolicy] = field(default_factory=dict)
    prepare: Callable[[DataFrame], DataFrame] | None = None
    in_waves: bool = True

    def policy(self, provider: str) -> RateLimitPolicy:
        """Return the provider's policy, or the default if it has none."""
        try:
            return self.policies[provider]
        except KeyError:
            return RateLimitPolicy()


# Each provider gets dedicated tasks, so the number of providers is capped.
MAX_PROVIDERS = 1_000
# At one request per second, a lane finishes a batch in a little over an hour.
REQUESTS_PER_WAVE = 4_000

_ROWS_PER_BATCH = 100
_ATTEMPT_SCHEMA = pa.schema(
    {
        **dict.fromkeys(LOGGED_FIELDS, pa.string()),
        "status_code": pa.int32(),
        "body": pa.string(),
        "fetched_at": pa.timestamp("us", "UTC"),
        "attempt": pa.int32(),
    }
)


def is_terminal_response(status: int | None, body: str | None) -> bool:
    """Return whether a response needs no retry: it is usable, or a 4xx other than 408 (timeout) or 429 (throttled)."""
    if status != 200:
        return status in range(400, 500) and status not in (408, 429)
    try:
        return isinstance(
            json.loads(body or "", parse_int=str, parse_constant=int), dict
        )
    except ValueError:
        return False
    except RecursionError:
        return True


def fetch_with_retries(
    requests: Iterable[Request],
    client: Client,
    policies: Mapping[str, RateLimitPolicy],
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[dict[str, Any]]:
    """Send requests sequentially and yield every attempt, retrying non-terminal responses with exponential backoff."""
    delay = 0.0
    for request in requests:
        policy = policies.get(request.provider, RateLimitPolicy())
        for attempt in range(policy.max_attempts):
            sleep(delay)
            try:
                status, body = client(request)
            except OSError:
                status, body = None, None
            outcome = {
                "status_code": status,
                "body": body,
                "fetched_at": datetime.now(UTC),
                "attempt": attempt,
            }
            yield request._asdict() | outcome
            is_retryable = not is_terminal_response(status, body)
            delay = max(
                policy.pause, policy.first_backoff * 2**attempt if is_retryable else 0
            )
            if not is_retryable:
                break


def send_requests(
    requests: DataFrame,
    connect: Callable[[], Client],
    policies: Mapping[str, RateLimitPolicy],
) -> DataFrame:
    """Eagerly send a DataFrame of `Request` rows and return every attempt. `policies` must cover all its providers."""
    *lane_offsets, num_lanes = accumulate(
        (policy.lanes for policy in policies.values()), initial=0
    )
    provider_lane = F.pmod(
        F.hash("request_key"),
        _lookup_by_provider({name: policy.lanes for name, policy in policies.items()}),
    )
    partition_id = (
        _lookup_by_provider(dict(zip(policies, lane_offsets, strict=True)))
        + provider_lane
    )

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_requests = (
            Request(**row) for batch in batches for row in batch.to_pylist()
        )
        attempts = fetch_with_retries(partition_requests, connect(), policies)
        while rows := list(islice(attempts, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, _ATTEMPT_SCHEMA)

    requests_with_url = requests.withColumn("url", F.coalesce("url", "request_key"))
    fields = [name for name in Request._fields if name in requests.columns]
    partitioned_df = requests_with_url.select(fields).repartitionById(
        num_lanes, partition_id
    )
    # Checkpoint immediately so that downstream recomputation cannot resend requests.
    return checkpoint(
        partitioned_df.mapInArrow(fetch_partition, from_arrow_schema(_ATTEMPT_SCHEMA))
    )


def fetch_into_log(
    requests: DataFrame, connection: Connection, log_path: str, last_seq: int
) -> int:
    """Send all requests, append the attempts to the log, and return its last `seq`.

    Each batch's `seq` values continue from `last_seq`, ordered by provider, request key and attempt.
    """
    providers_expr = f"slice(collect_set(provider), 1, {MAX_PROVIDERS + 1})"
    requests, metrics = checkpoint_with_metrics(
        requests, providers=providers_expr, size="count(*)"
    )
    if len(metrics["providers"]) > MAX_PROVIDERS:
        raise ValueError(f"A crawl can have at most {MAX_PROVIDERS} providers.")
    policies = {
        provider: connection.policy(provider)
        for provider in sorted(metrics["providers"])
    }
    columns = StructType.fromDDL(SCHEMAS["responses"]).names
    for batch in _split_into_batches(
        requests, metrics["size"], policies, connection.in_waves
    ):
        attempts = send_requests(
            connection.prepare(batch) if connection.prepare else batch,
            connection.connect,
            policies,
        )
        numbered_df = with_row_number(
            attempts, ["provider", "request_key", "attempt"]
        ).withColumn("seq", F.col("rank") + last_seq)
        numbered_df, observation = observe_metrics(
            numbered_df.select(columns), last_seq="max(seq)"
        )
        numbered_df.write.parquet(log_path, "append")
        last_seq = observation.get["last_seq"]
    return last_seq


def _split_into_batches(
    requests: DataFrame,
    size: int,
    policies: Mapping[str, RateLimitPolicy],
    in_waves: bool,
) -> list[DataFrame]:
    """Batch each provider's requests in key order, sized by its lane count, with one checkpoint partition per batch."""
    if size <= REQUESTS_PER_WAVE or not in_waves:
        return [requests] if size else []
    batch_size = _lookup_by_provider(
        {name: policy.lanes * REQUESTS_PER_WAVE for name, policy in policies.items()}
    )
    numbered_df = with_row_number(requests, ["request_key"], per=["provider"])
    numbered_df = numbered_df.withColumn(
        "wave", F.floor((F.col("rank") - 1) / batch_size)
    )
    numbered_df, observation = observe_metrics(
        numbered_df.drop("rank"), wave="max(wave)"
    )
    checkpointed_df = checkpoint(numbered_df, "wave")
    return [
        checkpointed_df.where(F.col("wave") == batch_id).drop("wave")
        for batch_id in range(observation.get["wave"] + 1)
    ]


def _lookup_by_provider(values: Mapping[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(values)), F.lit(list(values.values())))[
        F.col("provider")
    ]
