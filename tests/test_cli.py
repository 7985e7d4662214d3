"""The command line lists every job with a description and runs one."""

from __future__ import annotations

import tempfile

from phrasescope.__main__ import job_functions, main


def test_every_job_is_described(capsys):
    assert main(["list"]) == 0
    lines = [line for line in capsys.readouterr().out.splitlines() if line.strip()]
    assert len(lines) == len(job_functions()) >= 80
    assert all(len(line.split(None, 1)) == 2 for line in lines)
