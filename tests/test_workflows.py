"""Tests for workflows that publish results and must recover from interruptions."""

from __future__ import annotations

from dataclasses import replace

import pytest

from tastegrid import cli
from tastegrid.models.als import Als
from tastegrid.sources.tables import read_table
from tests.support import draw, read_user_histories, query, rows

QUICK_ALS = Als(rank=3, iterations=2)


def versions(folder):
    return {
        table_dir.name: len(list(table_dir.iterdir())) for table_dir in folder.iterdir()
    }


def test_cli_accepts_multi_value_options(spark, configure, odd_dir, tmp_path):
    configure({"spark.sql.session.timeZone": "UTC"})
    cli.main(
        [
            "--save-as",
            f"{tmp_path}/folds",
            "kfold_evaluation",
            odd_dir,
            *"--k 2 3 --metric mae --rank 1".split(),
        ]
    )
    assert sorted(
        row.k for row in spark.read.parquet(f"{tmp_path}/folds").collect() if row.mae
    ) == [2, 2, 3, 3, 3]


def test_cli_passes_options_to_job(spark, configure, odd_dir, tmp_path):
    configure({"spark.sql.session.timeZone": "UTC"})
    cli.main(
        ["--save-as", f"{tmp_path}/result", "user_rows", odd_dir, "--user-id", "900"]
    )
    assert {
        row.movie_id for row in spark.read.parquet(f"{tmp_path}/result").collect()
    } == set(read_user_histories(odd_dir)[900])


def test_cli_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_all_jobs()) <= set(capsys.readouterr().out.split())
