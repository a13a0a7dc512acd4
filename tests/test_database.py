"""Reads over JDBC, against an in-memory Derby database inside the session's own JVM."""

import json
from collections import Counter
from datetime import date

import pytest
from ratoon.plans.landing import land_manifest
from ratoon.sources.sql_text import as_subquery, bind

# A third of the rows share one key, a sixth have none, and two keys lie far out.
SKEWED_KEYS = [5] * 400 + [None] * 200 + [-(2**62), 2**62] + list(range(1000, 1598))
ROWS = Counter(enumerate(SKEWED_KEYS))


def test_markers_count_only_outside_quotes_and_comments():
    assert (
        bind("""a::text ':x' ":x" /* :x */ 1-:x""", {"x": -2})
        == """a::text ':x' ":x" /* :x */ 1-(-2)"""
    )
    assert (
        as_subquery("SELECT ';' -- a;\n; /* b */") == "(SELECT ';' -- a;\n /* b */\n) q"
    )
    with pytest.raises(ValueError, match="backslash"):
        bind(":x", {"x": "\\' OR 1=1"})
