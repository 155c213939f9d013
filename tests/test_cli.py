"""The command line runs the whole job and writes one folder per report."""

from __future__ import annotations

import os
import tempfile

from basketry.__main__ import main
from basketry.plans import runs


def test_command_line_writes_every_report(spark, data_root, capsys):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-test-"), "reports")
    main([os.path.join(data_root, "sf0.001"), out, "--format", "csv"])
    printed = capsys.readouterr().out.strip().splitlines()
    assert len(printed) == len(runs.REPORTS)
    assert sorted(os.listdir(out)) == sorted(runs.REPORTS)
