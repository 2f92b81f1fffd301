"""The command-line runner."""

import os

import pytest

from roomledger.__main__ import JOBS, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "summary" in listed and "kpi_summary" in listed and "throttle_hits" in listed
    assert set(JOBS) <= set(listed)


def test_summary_with_arguments(spark, data_root, scratch):
    out = os.path.join(scratch, "summary")
    data = os.path.join(data_root, "sf0.001")
    assert main(["summary", data, out, "--date-from", "2025-06-30", "--date-to", "2025-01-01"]) == 0
    from roomledger.plans import reports

    assert spark.read.parquet(out).collect() == reports.kpi_summary(spark, data).collect()
    with pytest.raises(Exception):
        main(["summary", data, out])
