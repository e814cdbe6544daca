import re
from datetime import date
from pathlib import Path

import pytest

from findaid import cli
from findaid.plans import keyword_search
from tests.support import assert_matches_sql


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def test_options_match_job_parameters():
    parser = cli.build_parser()
    args = parser.parse_args(
        "snapshot-keyword-search in --query a'b --day 2026-02-21 --include-things".split()
    )
    assert args.job is keyword_search.snapshot_keyword_search
    assert (args.data_dir, args.query, args.day, args.include_things) == (
        "in",
        "a'b",
        date(2026, 2, 21),
        True,
    )
    assert (
        parser.parse_args(
            ["fetch-pending-requests", "in", "--connect", "pathlib:Path"]
        ).connect
        is Path
    )


def test_builds_and_searches_index(odd_data, tmp_path, capsys):
    cli.main(
        ["keyword-index-build", odd_data, "--target", str(tmp_path), "--show", "0"]
    )
    cli.main(["search-stored-index", str(tmp_path), "--query", "grips", "--limit", "2"])
    results = re.findall(r"^\| +(\d+)\|(.*)", capsys.readouterr().out, re.MULTILINE)
    assert [rank for rank, _ in results] == ["1", "2"]
    assert "|description|" in results[0][1] and "grip" in results[0][1].lower()


def test_save_option_writes_result_to_parquet(spark, odd_data, tmp_path):
    cli.main(["host-counts", odd_data, "--save", f"{tmp_path}/hosts"])
    assert_matches_sql(spark.read.parquet(f"{tmp_path}/hosts"), "host_counts", odd_data)


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in cli.jobs() if f"`{name}`" not in readme] == []
