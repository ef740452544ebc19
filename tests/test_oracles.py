"""Jobs whose result plain SQL can state, compared with DuckDB."""

import pytest

from parley.plans import attribution as at
from parley.plans import speech_text as st
from parley.plans import walkthrough as wk
from tests.compare import assert_same_rows, duck

CASES = [
    (st.speech_current_versions, st.CURRENT_SPEECHES_SQL),
    (st.fill_empty_text, st.FILL_EMPTY_TEXT_SQL),
    (st.speeches_per_speaker, st.SPEECHES_PER_SPEAKER_SQL),
    (st.table_row_counts, st.TABLE_ROW_COUNTS_SQL),
    (st.late_ingest_by_year, st.LATE_INGEST_BY_YEAR_SQL),
    (st.stopword_set, st.STOPWORD_SET_SQL),
    (st.label_pattern_list, st.LABEL_PATTERN_LIST_SQL),
    (st.strip_speech_asides, st.STRIP_SPEECH_ASIDES_SQL),
    (st.strip_speech_quotes, st.STRIP_SPEECH_QUOTES_SQL),
    (st.speech_paragraphs, st.SPEECH_PARAGRAPHS_SQL),
    (at.train_test_assignment, at.TRAIN_TEST_ASSIGNMENT_SQL),
    (wk.text_line_words, wk.TEXT_LINE_WORDS_SQL),
    (wk.word_frequencies, wk.WORD_FREQUENCIES_SQL),
    (wk.file_word_totals, wk.FILE_WORD_TOTALS_SQL),
    (wk.text_word_total, wk.TEXT_WORD_TOTAL_SQL),
    (wk.word_pairs, wk.WORD_PAIRS_SQL),
    (wk.word_pair_group_sizes, wk.WORD_PAIR_GROUP_SIZES_SQL),
    (wk.word_pair_group_filter, wk.WORD_PAIR_GROUP_FILTER_SQL),
    (wk.word_pair_frequencies, wk.WORD_PAIR_FREQUENCIES_SQL),
    (wk.student_science_join, wk.STUDENT_SCIENCE_JOIN_SQL),
    (wk.student_mean_math, wk.STUDENT_MEAN_MATH_SQL),
    (wk.top_math_students, wk.TOP_MATH_STUDENTS_SQL),
    (wk.students_by_name, wk.STUDENTS_BY_NAME_SQL),
    (wk.student_subject_means, wk.STUDENT_SUBJECT_MEANS_SQL),
    (wk.number_bag_distinct, wk.NUMBER_BAG_DISTINCT_SQL),
    (wk.number_bag_union, wk.NUMBER_BAG_UNION_SQL),
    (wk.number_bag_intersection, wk.NUMBER_BAG_INTERSECTION_SQL),
    (wk.number_parity, wk.NUMBER_PARITY_SQL),
    (wk.parity_counts, wk.PARITY_COUNTS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    import os
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, job, sql):
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_latest_preview_in_order(spark, data_dir):
    assert_same_rows(st.latest_speeches_preview(spark, data_dir), duck(data_dir),
                     st.LATEST_SPEECHES_PREVIEW_SQL, ordered=True)


def test_students_by_name_order(spark, data_dir):
    names = [r.name for r in wk.students_by_name(spark, data_dir).collect()]
    nulls = [n for n in names if n is None]
    assert names[:len(nulls)] == nulls
    rest = names[len(nulls):]
    assert rest == sorted(rest, key=lambda s: s.encode("utf-8"))


def test_monthly_counts_batch_matches_sql(spark, data_dir):
    from parley.plans import streams
    assert_same_rows(streams.monthly_counts_batch(spark, data_dir), duck(data_dir), streams.MONTHLY_COUNTS_SQL)
