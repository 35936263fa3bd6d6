"""End-to-end tests for the CLI commands. All trades are synthetic."""

import pytest

from tests.support import make_archive_row, at, day
from tickloom.cli import main


def make_daily_archive(day_of_march: int) -> tuple:
    trade = f"202403{day_of_march},A,202403,090000,{day_of_march},1"
    return make_archive_row(day_of_march, 1, day(f"2024-03-{day_of_march}"), [trade])


def write_archive(folder, day_of_march: int) -> None:
    _, _, _, file_name, _, content = make_daily_archive(day_of_march)
    folder.mkdir(parents=True, exist_ok=True)
    (folder / file_name).write_bytes(content)


def test_list_and_query_commands(spark, small_market, tmp_path, capsys):
    main(["list"])
    assert "tick_file_report" in capsys.readouterr().out
    main(
        [
            "query",
            "tick_file_report",
            "--data",
            small_market,
            "--output",
            str(tmp_path / "report"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "report")).filter("loadable").count() > 0
