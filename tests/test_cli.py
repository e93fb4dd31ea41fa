"""The command line: job listing and one job written to a folder."""

from __future__ import annotations

import pytest

from forumtone import __main__ as cli


def test_lists_the_jobs(capsys):
    assert cli.main(["--list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "share_by_day" in listed and "train_sentiment_models" in listed
    assert all(not n.startswith("_") for n in listed)


def test_runs_a_job_into_a_folder(spark, sf001, tmp_path):
    out = str(tmp_path / "overall")
    assert cli.main(["share_overall", sf001, "--out", out]) == 0
    back = spark.read.parquet(out).collect()
    from forumtone.plans import queries

    assert back == queries.share_overall(spark, sf001).collect()


def test_jobs_without_stages_refuse_a_folder_for_them(capsys):
    with pytest.raises(SystemExit):
        cli.main(["share_overall", "/tables", "--stages", "/stages"])
    assert "keeps no stages" in capsys.readouterr().err
