"""Every job that has reference SQL returns the same rows as DuckDB running it.

Run on the sf0.01 tables and on the small copy with nulls, repeated rows and
repeated keys.
"""

from __future__ import annotations

import os

import pytest

from compare import same_rows
from opinio.plans import queries as Q
from opinio.plans.reference_sql import reference_sql

SQL = reference_sql()


def _job(name):
    return getattr(Q, name + "_query", None) or getattr(Q, name)


def _folders(root):
    out = [os.path.join(root, "sf0.01")]
    odd = os.path.join(os.path.dirname(root.rstrip("/")), "odd")
    if os.path.isdir(os.path.join(root, "odd")):
        out.append(os.path.join(root, "odd"))
    elif os.path.isdir(odd):
        out.append(odd)
    return out


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_reference_sql(spark, data_dir, name):
    for folder in _folders(data_dir):
        ok, msg = same_rows(_job(name)(spark, folder), folder, SQL[name])
        assert ok, f"{name} on {folder}: {msg}"
