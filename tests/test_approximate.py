"""Approximate jobs against exact answers computed by brute force in DuckDB."""

from __future__ import annotations

from sql_results import duck_for
from keyline.plans import urls, words
from keyline.plans.urls import URL_SEGMENT_COUNT_SQL
from keyline.plans.words import WORD_COUNT_SQL


def test_approx_distinct_words(spark, sf001):
    est = words.approx_distinct_words(spark, sf001).first().est
    exact = duck_for(sf001).execute(f"SELECT count(*) FROM ({WORD_COUNT_SQL})").fetchall()[0][0]
    assert abs(est - exact) <= 0.05 * exact


def test_approx_distinct_teachers_per_course(spark, sf001):
    got = {r.course: r.est for r in urls.approx_distinct_teachers_per_course(spark, sf001).collect()}
    exact = dict(duck_for(sf001).execute(f"SELECT course, count(*) FROM ({URL_SEGMENT_COUNT_SQL}) GROUP BY course").fetchall())
    assert set(got) == set(exact)
    for course, n in exact.items():
        assert abs(got[course] - n) <= 0.05 * n, course


def test_approx_line_length_quantiles(spark, odd):
    got = {r.p: r.len for r in words.approx_line_length_quantiles(spark, odd).collect()}
    lengths = sorted(x for (x,) in duck_for(odd).execute("SELECT length(value) FROM word_lines").fetchall())
    n = len(lengths)
    assert sorted(got) == [0.5, 0.9, 0.99]
    for p, value in got.items():
        assert value in lengths
        lo = lengths.index(value)
        hi = n - 1 - lengths[::-1].index(value)
        # some rank holding this value lies within 0.01 * N of p * N
        assert lo - 0.01 * n <= p * n <= hi + 1 + 0.01 * n, p


def test_approx_top_url_segments(spark, sf001):
    got = {(r.course, r.teacher): r.n_est for r in urls.approx_top_url_segments(spark, sf001).collect()}
    exact = {(c, t): n for c, t, n in duck_for(sf001).execute(URL_SEGMENT_COUNT_SQL).fetchall()}
    total = sum(exact.values())
    for pair, n in exact.items():
        if n >= 0.01 * total:
            assert pair in got
    for pair, est in got.items():
        assert exact[pair] >= 0.005 * total
        assert abs(est - exact[pair]) <= 0.001 * total
