"""Tests for Spark sessions created by the library."""

import os
import subprocess
import sys
from pathlib import Path

import pytest

import tillstream

GIB = 1 << 30


@pytest.mark.parametrize(
    ("settings", "gibibytes"), [({}, 4), ({"spark.driver.memory": "2g"}, 2)]
)
def test_local_session_increases_driver_memory_unless_configured(
    tmp_path, settings, gibibytes
):
    script = (
        "from tillstream.session import get_session\n"
        f"print(get_session('local[1]', {settings})._jvm.Runtime.getRuntime().maxMemory())"
    )
    clean_env = {
        name: value
        for name, value in os.environ.items()
        if "SPARK" not in name or name == "SPARK_HOME"
    }
    clean_env = {
        name: value
        for name, value in clean_env.items()
        if not name.endswith("_OPTIONS")
    }
    clean_env |= {
        "SPARK_CONF_DIR": str(tmp_path),
        "PYTHONPATH": str(Path(tillstream.__file__).parent.parent),
    }
    result = subprocess.run(
        [sys.executable, "-c", script],
        env=clean_env,
        cwd=tmp_path,
        capture_output=True,
        timeout=180,
    )
    assert result.returncode == 0, result.stderr
    assert int(result.stdout.split()[-1]) == pytest.approx(gibibytes * GIB, rel=0.2)
