"""The command-line runner finds every job and lists it."""

from __future__ import annotations

from rivulet.__main__ import jobs, main


def test_registry_holds_the_jobs():
    table = jobs()
    for name in ("log_cleaning_batch", "cdc_envelope_full", "request_log_ingest", "log_cleaning_job"):
        assert name in table
    assert "land_raw_lines" not in table


def test_list_and_usage(capsys):
    assert main(["--list"]) == 0
    assert "cdc_normalize" in capsys.readouterr().out.split()
    assert main(["no_such_job", "/nowhere", "/nowhere"]) == 2
