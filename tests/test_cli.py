from crashgrid.__main__ import available_jobs, main


def test_every_job_is_listed_with_its_purpose(capsys):
    jobs = available_jobs()
    for name in ("publish_datatable", "top_crash_places", "tag_crash_areas", "crash_grid_hotspots",
                 "upsert_crashes_latest", "run_all_reports"):
        assert name in jobs
    assert all((fn.__doc__ or "").strip() for fn in jobs.values())
    assert main(["--list"]) == 0
    assert "publish_datatable:" in capsys.readouterr().out
