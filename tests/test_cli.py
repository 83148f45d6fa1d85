"""The command line lists reports and runs one into a new Parquet folder."""

from __future__ import annotations

import pytest

from millrace.__main__ import main

from .support import data_dir


def test_list_names_every_report(capsys):
    assert main(["list"]) == 0
    out = capsys.readouterr().out
    assert "sensor_health_daily" in out and "quality_report" in out


def test_run_writes_a_new_folder_and_refuses_an_existing_one(spark, scratch):
    target = f"{scratch}/histogram"
    assert main(["run", "temperature_histogram", data_dir("sf0.001"), "--out", target]) == 0
    assert spark.read.parquet(target).count() > 0
    with pytest.raises(Exception):
        main(["run", "temperature_histogram", data_dir("sf0.001"), "--out", target])
