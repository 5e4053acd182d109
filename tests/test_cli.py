"""The command-line entry point runs a job end to end and never writes over existing output."""

import glob
import os

import pytest

from tickertext import cli
from tickertext.session import scratch_path


def test_hashtag_ranking_command(spark, sf_dir, capsys):
    out = scratch_path(spark, "cli")
    assert cli.main(["hashtag-ranking", "--input", sf_dir, "--output", out]) == 0
    assert "result rows written" in capsys.readouterr().out
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "ranked", "part-*"))):
        with open(part, encoding="utf-8") as fh:
            lines += fh.read().splitlines()
    counts = [int(line.split("\t")[1]) for line in lines]
    assert counts == sorted(counts, reverse=True) and len(lines) > 0
    ranked = spark.read.parquet(os.path.join(out, "result")).orderBy("rank").collect()
    assert [f"{r['term']}\t{r['n']}" for r in ranked] == lines


def test_existing_output_is_not_overwritten(spark, sf_dir):
    out = scratch_path(spark, "cli-twice")
    cli.main(["forum-post-stats", "--input", sf_dir, "--output", out])
    before = sorted(glob.glob(os.path.join(out, "**", "*"), recursive=True))
    with pytest.raises(Exception):
        cli.main(["forum-post-stats", "--input", sf_dir, "--output", out])
    assert sorted(glob.glob(os.path.join(out, "**", "*"), recursive=True)) == before
