"""Every module imports without a Spark session (no columns are built at import time)."""

from __future__ import annotations

import os
import pkgutil
import subprocess
import sys

import slotlens


def test_all_modules_import_without_a_session():
    names = [m.name for m in pkgutil.walk_packages(slotlens.__path__, "slotlens.")]
    code = "import importlib\n" + "".join(f"importlib.import_module({n!r})\n" for n in names)
    root = os.path.dirname(os.path.dirname(os.path.abspath(slotlens.__file__)))
    result = subprocess.run([sys.executable, "-c", code], cwd=root, capture_output=True, text=True,
                            timeout=120)
    assert result.returncode == 0, result.stderr[-2000:]
    assert len(names) >= 20
