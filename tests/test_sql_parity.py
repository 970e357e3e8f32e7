"""Tests that every query expressible in SQL matches DuckDB on both the sample and edge-case datasets."""

import pytest

from tests.support.datasets import assert_same_rows
from tests.support.together import run_selected_queries
from tickertone.plans import (
    index,
    index_sql,
    posts,
    posts_sql,
    scoring,
    scoring_sql,
    sequences,
    sequences_sql,
    streams,
    streams_sql,
    text,
    text_sql,
    training,
    training_sql,
)

SQL_BY_QUERY = {
    posts.clean_post_files: posts_sql.CLEANED_POST_FILES,
    posts.validate_posts: posts_sql.POST_STATUSES,
    posts.correct_post_years: posts_sql.CORRECTED_YEARS,
    posts.store_posts_by_day: posts_sql.LATEST_WATCHED_POSTS,
    posts.dedup_posts_keep_first: posts_sql.DEDUPLICATED_POSTS,
    posts.clean_results_store: posts_sql.DEDUPLICATED_RESULTS,
    posts.flag_chinese_titles: posts_sql.CHINESE_TITLE_FLAGS,
    posts.watchlist_readiness: posts_sql.WATCHLIST_READINESS,
    text.tokenize_corpus: text_sql.CORPUS_TOKENS,
    text.balance_corpus: text_sql.BALANCED_CORPUS,
    text.build_word_dictionary: text_sql.WORD_DICTIONARY,
    text.segment_without_dictionary: text_sql.CHARACTERS_AND_RUNS,
    text.fit_corpus_idf: text_sql.CORPUS_IDF,
    text.corpus_tfidf: text_sql.CORPUS_TFIDF,
    text.post_tfidf: text_sql.POST_TFIDF,
    training.evaluate_saved_model: training_sql.SAVED_MODEL_METRICS_SQL,
    scoring.score_daily_posts: scoring_sql.RESULTS_AFTER_LATEST_DAY,
    scoring.backfill_scores: scoring_sql.BACKFILLED_POSTS,
    scoring.score_posts_by_word: scoring_sql.SCORES_BY_WORD,
    scoring.score_posts_by_character: scoring_sql.SCORES_BY_CHARACTER,
    scoring.rescore_history: scoring_sql.RESCORED_DAYS,
    scoring.compare_token_units: scoring_sql.DAYS_BY_TOKEN_UNIT,
    scoring.model_coverage_by_day: scoring_sql.MODEL_COVERAGE,
    scoring.top_unknown_terms: scoring_sql.TOP_UNKNOWN_TERMS,
    scoring.sentiment_driving_terms: scoring_sql.DRIVING_TERMS,
    index.build_index_all_days: index_sql.INDEX_ON_ALL_DAYS,
    index.daily_sentiment_index: index_sql.DAILY_INDEX,
    index.index_moving_averages: index_sql.MOVING_AVERAGES,
    index.update_index_incrementally: index_sql.MERGED_INDEX,
    index.market_sentiment_index: index_sql.MARKET_INDEX,
    index.period_sentiment_index: index_sql.PERIOD_INDEX,
    index.rank_stocks_by_sentiment: index_sql.STOCK_RANKS,
    index.index_with_latest_quote: index_sql.INDEX_WITH_LATEST_QUOTE,
    index.index_by_next_trading_day: index_sql.INDEX_BY_NEXT_TRADING_DAY,
    index.sentiment_price_correlation: index_sql.PRICE_CORRELATION,
    index.sentiment_return_lead_lag: index_sql.RETURN_LEAD_LAG,
    sequences.load_sentence_files: sequences_sql.SENTENCES_AND_LABELS,
    sequences.build_vocabularies: sequences_sql.TRAINING_VOCABULARIES,
    sequences.prepare_sets_from_scratch: sequences_sql.SETS_FROM_SCRATCH,
    sequences.prepare_test_set: sequences_sql.ENCODED_TEST_SET,
    sequences.prepare_inference_sentences: sequences_sql.PREDICTION_INPUTS,
    sequences.map_token_ids: sequences_sql.CHARACTER_IDS,
    sequences.sequence_set_report: sequences_sql.SENTENCE_FILE_REPORT,
    sequences.load_embedding_file: sequences_sql.EMBEDDING_LINES,
    streams.stream_dedup_posts: streams_sql.POSTS_WITHOUT_RECENT_DUPLICATES,
    streams.stream_score_posts: streams_sql.INSERTED_POSTS,
    streams.stream_daily_index: streams_sql.LIVE_INDEX,
    streams.stream_closed_day_index: streams_sql.CLOSED_DAY_INDEX,
    streams.stream_index_with_quotes: streams_sql.INDEX_ON_QUOTED_DAYS,
    streams.stream_posts_to_index: streams_sql.WATCHED_POSTS_INDEX,
}

# One representative query per table lookup pattern.
QUERIES_WITH_LOOKUPS = [
    text.corpus_tfidf,
    scoring.score_daily_posts,
    scoring.score_posts_by_word,
    scoring.model_coverage_by_day,
    sequences.sequence_set_report,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, dataset):
    return run_selected_queries(request, spark, dataset)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(dataset, outcomes, query):
    expected = dataset.sql(SQL_BY_QUERY[query])
    assert expected
    assert_same_rows(outcomes[query].result(), expected)


@pytest.mark.parametrize("query", QUERIES_WITH_LOOKUPS)
def test_query_matches_reference_sql_without_broadcast(
    spark, awkward, nothing_fits, query
):
    assert_same_rows(query(spark, awkward.folder), awkward.sql(SQL_BY_QUERY[query]))
