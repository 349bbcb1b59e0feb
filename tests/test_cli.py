"""The command-line runner lists every job."""

from __future__ import annotations

from payrisk.__main__ import main
from payrisk.jobs.registry import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    assert capsys.readouterr().out.split() == sorted(JOBS)
