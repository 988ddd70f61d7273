"""Physical plans: filters and projections reach the scan, native jobs stay in the JVM, and the
shuffles are the ones the design calls for."""

from __future__ import annotations

import pytest

from keyline.operators import keys_in_all
from keyline.plans import fields, integers, keyed, urls, userdays, words


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def optimized_of(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "MapInArrow", "PythonMapInArrow", "FlatMapGroupsInPandas")

NATIVE_JOBS = [
    words.flat_map,
    words.word_count_by_file,
    words.line_count_by_file,
    words.distinct_words,
    words.top_words,
    words.common_words,
    words.word_file_tfidf,
    words.word_phrases,
    urls.course_line_count,
    urls.top_url_segments,
    urls.top_teachers_per_course,
    urls.course_teachers,
    urls.related_courses,
    userdays.user_day_count,
    userdays.daily_active_users,
    userdays.user_segments,
    keyed.join_full,
    keyed.cogroup_many,
    keyed.group_by,
    keyed.join_strings,
    keyed.key_totals_full_join,
    keyed.common_keys,
    keyed.key_spellings,
    integers.map_rows,
    integers.intersect_rows,
    integers.from_values,
    fields.split_fields,
    fields.array_access,
]


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_native_jobs_have_no_python_stage(spark, odd, job):
    plan = plan_of(job(spark, odd))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_word_file_filter_reaches_the_scan(spark, odd):
    plan = plan_of(words.count_words(words.word_file_lines(spark, odd)))
    assert "PushedFilters: [IsNotNull(path), StringStartsWith(path,in/word)" in plan
    assert "ReadSchema: struct<path:string,value:string>" in plan


def test_scans_read_only_needed_columns(spark, odd):
    assert "ReadSchema: struct<k:string>" in plan_of(keyed.top_keys(spark, odd))
    assert "ReadSchema: struct<v:int>" in plan_of(integers.reduce_all(spark, odd))
    assert "ReadSchema: struct<value:string>" in plan_of(urls.course_line_count(spark, odd))


def test_aggregations_combine_before_the_shuffle(spark, odd):
    plan = plan_of(urls.pair_counts(spark, odd))
    assert plan.index("partial_count") > plan.index("Exchange hashpartitioning(course")


def test_repeated_cogroup_input_is_scanned_once(spark, odd):
    plan = plan_of(keyed.cogroup_many(spark, odd))
    assert plan.count("FileScan parquet") == 2


def test_intersection_is_one_shuffle(spark, odd):
    a = spark.read.parquet(f"{odd}/ints_a.parquet").select("v")
    b = spark.read.parquet(f"{odd}/ints_b.parquet").select("v")
    assert plan_of(keys_in_all(a, b, key="v")).count("Exchange") == 1


def test_per_group_top_k_limits_before_the_shuffle(spark, odd):
    plan = plan_of(urls.top_teachers_per_course(spark, odd))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_url_parsing_is_not_repeated_by_a_pushed_filter(spark, odd):
    # the only filter sits above the aggregation, so each line is cut once, in one projection
    optimized = optimized_of(urls.pair_counts(spark, odd))
    assert optimized.count("Filter") == 1
    assert optimized.index("Filter") < optimized.index("Aggregate")


def test_top_n_does_not_sort_everything(spark, odd):
    assert "TakeOrderedAndProject" in plan_of(integers.top_n(spark, odd))
