"""Tests for the CLI and the side outputs of the jobs it runs."""

from __future__ import annotations

import json
from pathlib import Path

import pytest

from forecourt import cli
from forecourt.queries.catalog import discover_queries
from forecourt.sources.commits import CommitFolder
from forecourt.streaming.boards import PRICE_BOARD
from tests.builders import price
from tests.comparison import rows_of


def tables_written(capsys) -> set[str]:
    return {path.name for path in Path(capsys.readouterr().out.strip()).iterdir()}


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit) as exc_info:
        cli.main([command, "--help"])
    assert exc_info.value.code == 0 and "-dir" in capsys.readouterr().out


def test_list_queries_prints_every_query_with_description(capsys):
    cli.main(["list-queries"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(discover_queries()) and all(
        text.endswith(".") for text in descriptions.values()
    )


def test_analyse_history_writes_reports_and_profiles(
    spark, small_dir, tmp_path, capsys
):
    cli.main(
        [
            "analyse-history",
            "--input-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
            "--day",
            "2023-01-10",
        ]
    )
    assert tables_written(capsys) == {
        *("fuel", "component", "company", "cheapest_suburb", "day", "hour_on_day"),
        *(
            "null_profile",
            "summary_statistics",
            "date_range",
            "price_histogram",
            "price_density",
        ),
        *("component_shares", "correlation_matrix", "suburb_markers"),
        *(
            f"preview_{name}"
            for name in ("companies", "fuels", "observations", "prices", "stations")
        ),
    }


def test_query_output_table_is_named_after_query(spark, small_dir, tmp_path, capsys):
    cli.main(
        [
            "query",
            "--name",
            "silent_stations",
            "--input-dir",
            small_dir,
            "--output-dir",
            str(tmp_path),
        ]
    )
    assert tables_written(capsys) == {"silent_stations"}


def test_stream_reads_json_lines(spark, tmp_path):
    message = {
        "seq": 1,
        "topic": "raw/price",
        "received_at": "2024-03-02T12:00:00",
        "payload": json.dumps(price()),
    }
    (tmp_path / "input").mkdir()
    (tmp_path / "input" / "1.json").write_text(json.dumps(message))
    dir_args = [
        f"--{name}-dir={tmp_path / name}" for name in ("input", "output", "progress")
    ]
    cli.main(["price-board", *dir_args, "--format", "json"])
    assert rows_of(
        CommitFolder(spark, str(tmp_path / "output")).merged(PRICE_BOARD), "price"
    ) == [(172.9,)]
