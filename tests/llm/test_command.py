"""Test the CLI in an environment where the Python workers cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

import pyarrow.parquet as pq

import perilbook

PROGRAM = """
import runpy, sys
sys.path.append(sys.argv.pop())
runpy.run_module("perilbook.llm", run_name="__main__")
"""


def test_query_runs_without_package_installed_on_workers(corpus, tmp_path):
    repo_root = Path(perilbook.__file__).parents[1]
    command = [
        sys.executable,
        "-c",
        PROGRAM,
        "page_texts",
        corpus,
        tmp_path / "texts",
        repo_root,
    ]
    subprocess.run(
        command, cwd=tmp_path, env={**os.environ, "PYTHONPATH": ""}, check=True
    )
    assert len(pq.read_table(tmp_path / "texts")) == len(
        pq.read_table(f"{corpus}/pages.parquet")
    )
