"""The shared work folder: taken from the session, chosen only when none is named."""

import os
import subprocess
import sys
import tempfile

SCRIPT = """
import sys
sys.path.insert(0, {repo!r})
from pyspark.sql import SparkSession
from sigwatch.session import work_dir
spark = (SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false")
         .config("spark.sql.warehouse.dir", {warehouse!r}){extra}.getOrCreate())
print("WORK", work_dir(spark))
print("CONTEXT", spark.sparkContext.getCheckpointDir())
"""


def _run(extra: str) -> dict:
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    scratch = tempfile.mkdtemp(prefix="sigwatch-session-")
    conf_dir = tempfile.mkdtemp(prefix="sigwatch-conf-")  # no defaults file: nothing is configured
    code = SCRIPT.format(repo=repo, warehouse=os.path.join(scratch, "wh"), extra=extra)
    env = dict(os.environ, SPARK_CONF_DIR=conf_dir)
    out = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=300)
    lines = dict(line.split(" ", 1) for line in out.stdout.splitlines() if line.startswith(("WORK", "CONTEXT")))
    lines["scratch"] = scratch
    return lines


def test_named_checkpoint_folder_is_used():
    named = os.path.join(tempfile.mkdtemp(prefix="sigwatch-named-"), "ckpt")
    got = _run(f'.config("spark.checkpoint.dir", {named!r})')
    assert got["WORK"] == named
    assert named in got["CONTEXT"]


def test_unset_checkpoint_folder_falls_back_to_the_warehouse():
    got = _run("")
    assert got["WORK"].endswith("/wh/_sigwatch_checkpoints")
    assert "_sigwatch_checkpoints" in got["CONTEXT"]


def test_command_line_runs_a_named_job():
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="sigwatch-cli-"), "hot")
    done = subprocess.run([sys.executable, "-m", "sigwatch", "clients.hot_clients", folder, "--out", out, "--cores", "2"],
                          cwd=repo, capture_output=True, text=True, timeout=300)
    assert done.returncode == 0, done.stderr[-2000:]
    assert any(name.endswith(".parquet") for name in os.listdir(out))
