"""Every job that has a SQL statement of its result is compared with DuckDB running it.

Run over the sf0.01 tables and over the small tables with nulls, repeated rows and repeated keys.
Rows are compared as multisets; column names must match too.
"""

from __future__ import annotations

import pytest

from sql_results import as_multiset, duck_for
from keyline.plans import events, fields, integers, keyed, reuse, urls, userdays, words

MODULES = [words, urls, userdays, keyed, integers, fields, reuse, events]


def _pairs():
    out = []
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                job = name[: -len("_SQL")].lower()
                out.append(pytest.param(mod, job, getattr(mod, name), id=f"{mod.__name__.rsplit('.', 1)[1]}.{job}"))
    return out


@pytest.mark.parametrize("dataset", ["sf001", "odd"])
@pytest.mark.parametrize("mod,job,sql", _pairs())
def test_job_matches_sql(spark, request, dataset, mod, job, sql):
    data_dir = request.getfixturevalue(dataset)
    df = getattr(mod, job)(spark, data_dir)
    con = duck_for(data_dir)
    expected = con.execute(sql).fetchall()
    expected_cols = [d[0] for d in con.description]
    got = df.collect()
    assert df.columns == expected_cols
    assert len(got) == len(expected)
    assert as_multiset(got) == as_multiset(expected)


def test_every_job_with_sql_is_covered():
    jobs = {p.values[1] for p in _pairs()}
    assert {"word_count", "url_segment_count", "join_full", "cogroup_many", "fold_by_key", "top_n"} <= jobs
