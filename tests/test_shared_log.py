"""The log copy for sharing and the caller summaries, over files that arrive in two runs."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import os
import subprocess
import sys

import pytest
from tests.test_commands import ROOT

SECRET = "made up for this test"


def share(folder, secret):
    env = {**os.environ, "PYTHONPATH": str(ROOT), "LOG_SHARE_SECRET": secret}
    return subprocess.run(
        [sys.executable, "-m", "quarry.commands.share_log", "--master", "local[2]", "--input",
         f"{folder}/landing", "--state", f"{folder}/state", "--output", f"{folder}/out"],
        cwd=ROOT, env=env, capture_output=True, text=True, timeout=600)


def pseudonym(text):
    return None if text is None else hmac.new(SECRET.encode(), text.encode(),
                                              hashlib.sha256).hexdigest()


def test_sharing_needs_a_secret(tmp_path):
    done = share(tmp_path, "")
    assert done.returncode == 1 and "LOG_SHARE_SECRET" in done.stderr
    assert not (tmp_path / "out").exists()
