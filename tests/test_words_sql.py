"""Word-stream queries against their reference SQL on two table sets."""

import pytest

from tests.compare import assert_same, duck
from tributary.plans import words as w

CASES = [
    (w.ingest_word_events, w.INGEST_WORD_EVENTS_SQL),
    (w.quarantine_word_events, w.QUARANTINE_WORD_EVENTS_SQL),
    (w.word_pairs, w.WORD_PAIRS_SQL),
    (w.running_word_totals, w.RUNNING_WORD_TOTALS_SQL),
    (w.running_word_count_report, w.RUNNING_WORD_COUNT_REPORT_SQL),
    (w.latest_word_totals, w.LATEST_WORD_TOTALS_SQL),
    (w.frequent_words_above_two, w.FREQUENT_WORDS_ABOVE_TWO_SQL),
    (w.window_word_counts, w.WINDOW_WORD_COUNTS_SQL),
    (w.window_distinct_words, w.WINDOW_DISTINCT_WORDS_SQL),
    (w.window_top_words, w.WINDOW_TOP_WORDS_SQL),
    (w.top_words_per_second, w.TOP_WORDS_PER_SECOND_SQL),
    (w.event_time_window_counts, w.EVENT_TIME_WINDOW_COUNTS_SQL),
    (w.late_dropped_events, w.LATE_DROPPED_EVENTS_SQL),
    (w.window_count_corrections, w.WINDOW_COUNT_CORRECTIONS_SQL),
    (w.top_words_per_second_event_time, w.TOP_WORDS_PER_SECOND_EVENT_TIME_SQL),
    (w.top_words_per_minute, w.TOP_WORDS_PER_MINUTE_SQL),
    (w.trending_words, w.TRENDING_WORDS_SQL),
    (w.distinct_words_per_minute, w.DISTINCT_WORDS_PER_MINUTE_SQL),
    (w.top_words_overall, w.TOP_WORDS_OVERALL_SQL),
    (w.source_activity, w.SOURCE_ACTIVITY_SQL),
    (w.redelivered_events, w.REDELIVERED_EVENTS_SQL),
    (w.arrival_lateness_per_minute, w.ARRIVAL_LATENESS_PER_MINUTE_SQL),
    (w.generate_random_words, w.GENERATE_RANDOM_WORDS_SQL),
    (w.window_word_lists, w.WINDOW_WORD_LISTS_SQL),
    (w.write_word_lines, w.WRITE_WORD_LINES_SQL),
    (w.word_spelling_variants, w.WORD_SPELLING_VARIANTS_SQL),
    (w.arrival_batch_report, w.ARRIVAL_BATCH_REPORT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_matches_sql(spark, request, which, query, sql):
    root = request.getfixturevalue(which)
    assert_same(query(spark, root), duck(root), sql)
