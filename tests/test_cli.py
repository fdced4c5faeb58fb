"""The command-line entry: usage messages and the two path-driven jobs."""

from __future__ import annotations

import os

from termflow.cli import main


def test_usage_without_arguments(capsys):
    assert main([]) == 2
    assert main(["value-total"]) == 2
    assert "usage" in capsys.readouterr().err
    assert main(["wordcount", "only-input"]) == 2


def test_wordcount_and_value_total(spark, sf_small, scratch, capsys):
    # A made-up text file with a tab and a blank line.
    src = os.path.join(scratch, "in")
    os.makedirs(src)
    with open(os.path.join(src, "a.txt"), "w") as f:
        f.write("x y\tx\n\nz\n")
    assert main(["wordcount", src, os.path.join(scratch, "out")]) == 0
    assert "3 distinct words" in capsys.readouterr().out
    assert main(["value-total", os.path.join(sf_small, "kv_lines.parquet")]) == 0
    assert "good_lines=" in capsys.readouterr().out
