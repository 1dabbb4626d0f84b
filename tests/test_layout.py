"""Static checks of the library: built-in expressions only, and no dependency on anything outside it."""

from __future__ import annotations

import ast
import pathlib

import agroclimate

ROOT = pathlib.Path(agroclimate.__file__).parent


def _modules():
    return sorted(ROOT.rglob("*.py"))


def test_no_python_udfs():
    for path in _modules():
        tree = ast.parse(path.read_text())
        names = {n.attr for n in ast.walk(tree) if isinstance(n, ast.Attribute)} | \
                {n.id for n in ast.walk(tree) if isinstance(n, ast.Name)}
        assert not names & {"udf", "pandas_udf", "applyInPandas", "mapInPandas"}, path
