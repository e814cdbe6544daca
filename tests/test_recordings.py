"""Tests for how much recorded data a replay scans and shuffles."""

import pytest

from findaid.sources import fetcher, recordings
from findaid.sources.tables import read_table
from tests.support import (
    configured,
    physical_plan,
    rows,
    count_shuffled_rows,
    write_tables,
)


@pytest.fixture
def replay(spark, tmp_path):
    # These recordings are synthetic test data.
    responses = [
        {
            "answer_id": n,
            "provider": "things",
            "request_key": f"t/{n}",
            "status_code": 200,
            "body": f'{{"id":{n}}}',
        }
        for n in range(5_000)
    ]
    patterns = [{"pattern_id": n, "record": "{}"} for n in range(5_000)]
    return recordings.create_replay_connection(
        spark,
        write_tables(tmp_path, recorded_answers=responses, recorded_patterns=patterns),
    )


def test_unrequested_recordings_are_not_shuffled(spark, replay):
    values = "('things', 'detail', 't/7'), ('things', 'detail', 't/none'), ('patterns', 'detail', 'p?ids=9+9000+3')"
    requests = spark.sql(f"VALUES {values}").toDF("provider", "kind", "request_key")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        prepared_df = replay.prepare(requests)
        bodies = {
            row.request_key: row.context and row.context[0].body
            for row in prepared_df.collect()
        }
    assert bodies == {
        "t/7": '{"id":7}',
        "t/none": None,
        "p?ids=9+9000+3": '{"patterns":{"9":{},"3":{}}}',
    }
    assert count_shuffled_rows(prepared_df) < 100
    assert "pattern_id" not in physical_plan(
        replay.prepare(requests.filter("provider = 'things'"))
    )


def test_replay_fetches_round_in_one_pass_regardless_of_batch_size(
    spark, replay, tmp_path, monkeypatch
):
    monkeypatch.setattr(fetcher, "REQUESTS_PER_WAVE", 1)
    num_requests = 4 * replay.policy("things").lanes
    requests = spark.range(num_requests).selectExpr(
        "IF(id % 2 = 0, 'repos', 'things')", *["concat('t/', id)"] * 5
    )
    fetcher.fetch_into_log(
        requests.toDF(*fetcher.LOGGED_FIELDS),
        replay,
        f"{tmp_path}/responses.parquet",
        0,
    )
    sent = [
        row[1:]
        for row in rows(
            read_table(spark, str(tmp_path), "responses"),
            "seq",
            "provider",
            "request_key",
        )
    ]
    assert len(sent) == num_requests and sent == sorted(sent)
