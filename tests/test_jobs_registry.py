"""Every named job runs with its defaults on the smallest tables, and the command line lists them."""

import inspect

import pytest

from corpdesk.__main__ import main
from corpdesk.jobs import JOBS
from corpdesk.sources.tables import Database
from tests.helpers import data_dir


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_runs(spark, name, tmp_path):
    db = Database(spark, data_dir("sf0.001"))
    kwargs = {"out": str(tmp_path / "out")} if "out" in inspect.signature(JOBS[name]).parameters else {}
    df = JOBS[name](spark, db, **kwargs)
    assert df.columns
    df.write.format("noop").mode("overwrite").save()


def test_cli_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = {line.split("(", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert listed == set(JOBS)
