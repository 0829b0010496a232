"""The command line lists every job that takes a session and a table folder."""

from __future__ import annotations

from rentwise.__main__ import job_names, main


def test_job_names_cover_the_reports():
    names = job_names()
    assert {"top_revenue_category", "films_per_category", "feed_ingest_by_date", "rental_reports_run"} <= set(names)
    assert "default_out" not in names


def test_list_prints_jobs(capsys):
    assert main(["--list"]) == 0
    assert "top_category_whole_hours" in capsys.readouterr().out.split()
