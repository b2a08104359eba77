import os
import subprocess
import sys

import pytest
from pyspark import cloudpickle

from stargauge.llm import __main__ as command_line
from stargauge.llm.sharding import FeistelPermutation
from stargauge.llm.signatures import MinHash


def test_writes_query_result_to_printed_path(
    spark, corpus, corpus_dir, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(command_line, "build_session", lambda master: spark)
    command_line.main(
        ["shard_assignment", "--data", corpus_dir, "--output", str(tmp_path)]
    )
    assert spark.read.parquet(capsys.readouterr().out.strip()).count() == len(corpus)


def test_help_lists_the_queries(capsys):
    with pytest.raises(SystemExit):
        command_line.main(["--help"])
    assert "near_duplicates" in capsys.readouterr().out


def test_task_code_unpickles_without_library_installed(tmp_path):
    script = "import pickle, sys; pickle.load(sys.stdin.buffer); assert 'stargauge' not in sys.modules"
    pickled = cloudpickle.dumps([MinHash(), FeistelPermutation(5)])
    environment = os.environ | {"PYTHONPATH": ""}
    subprocess.run(
        [sys.executable, "-c", script],
        input=pickled,
        cwd=tmp_path,
        env=environment,
        check=True,
    )
