"""Column expressions used by the operators and jobs."""

from keyline.functions.records import record_text
from keyline.functions.strings import (
    code_point_length,
    glob_to_regex,
    path_matches,
    split_keep_inner,
    split_regex_keep_inner,
    split_words,
    utf16_length,
)
from keyline.functions.urls import (
    parse_course_teacher_arrow,
    parse_course_teacher_pandas,
    url_segments,
)
from keyline.functions.userdays import user_day_struct, with_user_day

__all__ = [
    "code_point_length",
    "glob_to_regex",
    "parse_course_teacher_arrow",
    "parse_course_teacher_pandas",
    "path_matches",
    "record_text",
    "split_keep_inner",
    "split_regex_keep_inner",
    "split_words",
    "url_segments",
    "user_day_struct",
    "utf16_length",
    "with_user_day",
]
