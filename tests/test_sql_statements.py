"""Each query against the DuckDB statement of its result, on the small tables and the odd ones."""

import pytest

from oracle import assert_same_rows
from tidemark import streaming
from tidemark.plans import audits, backtest, features, indicators, mentions, prices, rebuild, sentiment, training

CASES = {
    "price_lines": (prices.price_lines, prices.PRICE_LINES_SQL),
    "rejected_lines": (prices.rejected_price_lines, prices.REJECTED_LINES_SQL),
    "vendor_universe": (prices.vendor_universe, prices.VENDOR_UNIVERSE_SQL),
    "price_table": (prices.price_table, prices.PRICE_TABLE_SQL),
    "new_price_rows": (prices.new_price_rows, prices.NEW_PRICE_ROWS_SQL),
    "new_price_ids": (prices.new_price_ids, prices.NEW_PRICE_IDS_SQL),
    "duplicate_bar_keys": (prices.duplicate_bar_keys, prices.DUPLICATE_BAR_KEYS_SQL),
    "price_revisions": (prices.price_revisions, prices.PRICE_REVISIONS_SQL),
    "reject_summary": (prices.reject_summary, prices.REJECT_SUMMARY_SQL),
    "ticker_freshness": (prices.ticker_freshness, prices.TICKER_FRESHNESS_SQL),
    "price_gaps": (audits.price_gap_report, audits.PRICE_GAPS_SQL),
    "cascade_purge": (audits.cascade_purge, audits.CASCADE_PURGE_SQL),
    "news_reach": (audits.news_reach_report, audits.NEWS_REACH_SQL),
    "rebuilt_tickers": (rebuild.rebuild_tickers, rebuild.REBUILT_FEATURES_SQL),
    "backtest": (backtest.prediction_backtest, backtest.BACKTEST_SQL),
    "new_indicator_rows": (indicators.new_indicator_rows, indicators.NEW_INDICATOR_ROWS_SQL),
    "new_feature_rows": (features.new_feature_rows, features.NEW_FEATURE_ROWS_SQL),
    "indicator_rows": (indicators.indicator_rows, indicators.INDICATOR_ROWS_SQL),
    "moving_averages": (indicators.moving_averages, indicators.MOVING_AVERAGES_SQL),
    "volume_average": (indicators.volume_average, indicators.VOLUME_AVERAGE_SQL),
    "exponential_averages": (indicators.exponential_averages, indicators.EXPONENTIAL_AVERAGES_SQL),
    "relative_strength": (indicators.relative_strength, indicators.RELATIVE_STRENGTH_SQL),
    "daily_returns": (indicators.daily_returns, indicators.DAILY_RETURNS_SQL),
    "next_bar_labels": (indicators.next_bar_labels, indicators.NEXT_BAR_LABELS_SQL),
    "ordered_series": (indicators.ordered_series, indicators.ORDERED_SERIES_SQL),
    "latest_indicator_snapshot": (indicators.latest_indicator_snapshot,
                                  indicators.LATEST_INDICATOR_SNAPSHOT_SQL),
    "bars_with_indicators": (indicators.bars_with_indicators, indicators.BARS_WITH_INDICATORS_SQL),
    "aliases": (mentions.aliases, mentions.ALIASES_SQL),
    "ambiguous_aliases": (mentions.ambiguous_aliases, mentions.AMBIGUOUS_ALIASES_SQL),
    "alias_sort_keys": (mentions.alias_sort_keys, mentions.ALIAS_SORT_KEYS_SQL),
    "alias_occurrences": (mentions.alias_occurrences, mentions.ALIAS_OCCURRENCES_SQL),
    "item_dates": (mentions.item_dates, mentions.ITEM_DATES_SQL),
    "feed_articles": (mentions.feed_articles, mentions.FEED_ARTICLES_SQL),
    "mention_table": (mentions.mention_table, mentions.MENTION_TABLE_SQL),
    "new_mentions": (mentions.new_mentions, mentions.NEW_MENTIONS_SQL),
    "mentions_with_asset": (mentions.mentions_with_asset, mentions.MENTIONS_WITH_ASSET_SQL),
    "daily_mention_counts": (mentions.daily_mention_counts, mentions.DAILY_MENTION_COUNTS_SQL),
    "feed_activity": (mentions.feed_activity, mentions.FEED_ACTIVITY_SQL),
    "score_runs": (sentiment.score_run_table, sentiment.SCORE_RUNS_SQL),
    "label_scores": (sentiment.label_scores, sentiment.LABEL_SCORES_SQL),
    "latest_run_time": (sentiment.latest_run_time, sentiment.LATEST_RUN_TIME_SQL),
    "latest_run_scores": (sentiment.latest_run_scores, sentiment.LATEST_RUN_SCORES_SQL),
    "confident_run_scores": (sentiment.confident_run_scores, sentiment.CONFIDENT_RUN_SCORES_SQL),
    "mention_scores": (sentiment.mention_scores, sentiment.MENTION_SCORES_SQL),
    "daily_sentiment": (sentiment.daily_sentiment, sentiment.DAILY_SENTIMENT_SQL),
    "daily_mean_next_to_score": (sentiment.mention_scores_with_daily_mean,
                                 sentiment.MENTION_SCORES_WITH_DAILY_MEAN_SQL),
    "source_sentiment_bias": (sentiment.source_sentiment_bias, sentiment.SOURCE_SENTIMENT_BIAS_SQL),
    "feature_matrix": (features.feature_matrix, features.FEATURE_MATRIX_SQL),
    "indicators_with_sentiment": (features.indicators_with_sentiment,
                                  features.INDICATORS_WITH_SENTIMENT_SQL),
    "training_table": (features.training_table, features.TRAINING_TABLE_SQL),
    "sentiment_direction": (features.sentiment_direction, features.SENTIMENT_DIRECTION_SQL),
    "feature_vectors": (training.feature_vectors, training.FEATURE_VECTORS_SQL),
    "sequences": (training.sequences, training.SEQUENCES_SQL),
    "sequence_splits": (training.sequence_splits, training.SEQUENCE_SPLITS_SQL),
    "scaled_features": (training.scaled_features, training.SCALED_FEATURES_SQL),
    "stand_in_predictions": (training.stand_in_predictions, training.STAND_IN_PREDICTIONS_SQL),
    "binarized": (training.binarized, training.BINARIZED_SQL),
    "confusion": (training.confusion, training.CONFUSION_SQL),
    "report": (training.report, training.REPORT_SQL),
    "split_accuracy": (training.split_accuracy, training.SPLIT_ACCURACY_SQL),
    "up_class_scores": (training.up_class_scores, training.UP_CLASS_SCORES_SQL),
    "exact_auc": (training.exact_auc, training.EXACT_AUC_SQL),
    "sweep": (training.sweep, training.SWEEP_SQL),
    "best_threshold": (training.best_sweep_threshold, training.BEST_THRESHOLD_SQL),
    "tuned_test_accuracy": (training.tuned_test_accuracy, training.TUNED_TEST_ACCURACY_SQL),
    "ticker_accuracy": (training.ticker_accuracy, training.TICKER_ACCURACY_SQL),
    "streamed_price_table": (streaming.streamed_price_table, prices.PRICE_TABLE_SQL),
    "price_job_run": (prices.run_price_job, prices.PRICE_TABLE_SQL),
    "indicator_job_run": (indicators.run_indicator_job, indicators.INDICATOR_ROWS_SQL),
    "feature_job_run": (features.run_feature_job, features.FEATURE_MATRIX_SQL),
    "mention_job_run": (mentions.run_mention_job, mentions.MENTION_TABLE_SQL),
    "score_load_run": (sentiment.run_score_load, sentiment.SCORE_RUNS_SQL),
    "streamed_mention_table": (streaming.streamed_mention_table, mentions.MENTION_TABLE_SQL),
    "streamed_mention_counts": (streaming.streamed_mention_counts, mentions.DAILY_MENTION_COUNTS_SQL),
    "streamed_daily_sentiment": (streaming.streamed_daily_sentiment, sentiment.DAILY_SENTIMENT_SQL),
}

# Queries over the dirtiest inputs: landing lines, feed items and score runs.
ODD_CASES = [
    "price_lines", "rejected_lines", "price_table", "new_price_ids", "price_revisions",
    "ticker_freshness", "price_gaps", "indicator_rows", "exponential_averages", "relative_strength",
    "ambiguous_aliases", "mention_table", "new_mentions", "feed_activity", "score_runs", "latest_run_time",
    "daily_sentiment", "feature_matrix", "sequences", "exact_auc", "sweep",
    "cascade_purge", "news_reach", "rebuilt_tickers", "backtest",
]


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, sf001, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, sf001), sf001, sql)


@pytest.mark.parametrize("name", ODD_CASES)
def test_matches_sql_statement_on_odd_tables(spark, odd, name):
    query, sql = CASES[name]
    assert_same_rows(query(spark, odd), odd, sql)
