"""Every table-bound job against its reference SQL, run by DuckDB over the
same Parquet tables, on the regular and the odd tables."""

import pytest
from pyspark.errors import PySparkException

from pricelens.plans import car_prices, cars, pairs, quote_history, stocks, ticker_series
from pricelens.plans import table_queries as tq
from support import assert_same_rows, data_dir, duck_rows

CASES = {
    "ad_ingest": (tq.ad_ingest, cars.AD_INGEST_SQL),
    "ad_quarantine": (tq.ad_quarantine, cars.AD_QUARANTINE_SQL),
    "ad_latest_delivery": (tq.ad_latest_delivery, cars.AD_LATEST_DELIVERY_SQL),
    "car_monthly_price_trend": (tq.car_monthly_price_trend, cars.CAR_MONTHLY_PRICE_TREND_SQL),
    "car_make_spellings": (tq.car_make_spellings, cars.CAR_MAKE_SPELLINGS_SQL),
    "ticker_daily_gaps": (tq.ticker_daily_gaps, stocks.TICKER_DAILY_GAPS_SQL),
    "market_daily_breadth": (tq.market_daily_breadth, stocks.MARKET_DAILY_BREADTH_SQL),
    "ticker_max_drawdown": (tq.ticker_max_drawdown, stocks.TICKER_MAX_DRAWDOWN_SQL),
    "car_avg_price_latest": (tq.car_avg_price_latest, cars.CAR_AVG_PRICE_LATEST_SQL),
    "car_listing_counts_latest": (tq.car_listing_counts_latest, cars.CAR_LISTING_COUNTS_LATEST_SQL),
    "car_avg_price_valid": (tq.car_avg_price_valid, cars.CAR_AVG_PRICE_VALID_SQL),
    "car_listing_counts": (tq.car_listing_counts, cars.CAR_LISTING_COUNTS_SQL),
    "car_budget_listings_valid": (tq.car_budget_listings_valid, cars.CAR_BUDGET_LISTINGS_VALID_SQL),
    "car_make_summary": (tq.car_make_summary, cars.CAR_MAKE_SUMMARY_SQL),
    "ad_reject_counts": (tq.ad_reject_counts, cars.AD_REJECT_COUNTS_SQL),
    "ad_price_token_frequency": (tq.ad_price_token_frequency, cars.AD_PRICE_TOKEN_FREQUENCY_SQL),
    "ad_file_summary": (tq.ad_file_summary, cars.AD_FILE_SUMMARY_SQL),
    "quote_ingest": (tq.quote_ingest, stocks.QUOTE_INGEST_SQL),
    "quote_quarantine": (tq.quote_quarantine, stocks.QUOTE_QUARANTINE_SQL),
    "quote_upsert_latest": (tq.quote_upsert_latest, stocks.QUOTE_UPSERT_LATEST_SQL),
    "ticker_monthly_avg_close": (tq.ticker_monthly_avg_close, stocks.TICKER_MONTHLY_AVG_CLOSE_SQL),
    "stock_monthly_avg_close_2020": (tq.stock_monthly_avg_close_2020, stocks.STOCK_MONTHLY_AVG_CLOSE_2020_SQL),
    "stock_monthly_avg_close_valid": (tq.stock_monthly_avg_close_valid, stocks.STOCK_MONTHLY_AVG_CLOSE_VALID_SQL),
    "stock_rows_per_date": (tq.stock_rows_per_date, stocks.STOCK_ROWS_PER_DATE_SQL),
    "stock_open_at_most_valid": (tq.stock_open_at_most_valid, stocks.STOCK_OPEN_AT_MOST_VALID_SQL),
    "duplicate_trade_dates": (tq.duplicate_trade_dates, stocks.DUPLICATE_TRADE_DATES_SQL),
    "stock_monthly_avg_close_by_file": (tq.stock_monthly_avg_close_by_file, stocks.STOCK_MONTHLY_AVG_CLOSE_BY_FILE_SQL),
    "parse_key_value": (tq.parse_key_value, pairs.PARSE_KEY_VALUE_SQL),
    "mean_by_key": (tq.mean_by_key, pairs.MEAN_BY_KEY_SQL),
    "pair_price_frequency_by_list": (tq.pair_price_frequency_by_list, pairs.PAIR_PRICE_FREQUENCY_BY_LIST_SQL),
    "car_price_frequency": (tq.car_price_frequency, pairs.CAR_PRICE_FREQUENCY_SQL),
    "stock_value_frequency": (tq.stock_value_frequency, pairs.STOCK_VALUE_FREQUENCY_SQL),
    "keep_price_at_most": (tq.keep_price_at_most, pairs.KEEP_PRICE_AT_MOST_SQL),
    "extract_field": (tq.extract_field, tq.EXTRACT_FIELD_SQL),
    "format_pairs": (tq.format_pairs, tq.FORMAT_PAIRS_SQL),
    "tap": (tq.tap, tq.TAP_SQL),
    "count_by_value": (tq.count_by_value, tq.COUNT_BY_VALUE_SQL),
    "write_delimited": (tq.write_delimited, tq.MAKE_COUNTS_SQL),
    "preview": (tq.preview, tq.PREVIEW_SQL),
    "drop_header": (tq.drop_header, tq.DROP_HEADER_SQL),
    "split_header": (tq.split_header, tq.SPLIT_HEADER_SQL),
    "keep_keys": (tq.keep_keys, tq.KEEP_KEYS_SQL),
    "ticker_monthly_ohlc": (tq.ticker_monthly_ohlc, stocks.TICKER_MONTHLY_OHLC_SQL),
    "ticker_quote_flags": (tq.ticker_quote_flags, stocks.TICKER_QUOTE_FLAGS_SQL),
    "ad_price_corrections": (tq.ad_price_corrections, cars.AD_PRICE_CORRECTIONS_SQL),
    "car_price_outliers": (tq.car_price_outliers, cars.CAR_PRICE_OUTLIERS_SQL),
    "ad_price_cube": (tq.ad_price_cube, car_prices.AD_PRICE_CUBE_SQL),
    "quote_history": (tq.quote_history, quote_history.QUOTE_HISTORY_SQL),
    "ticker_adjustments": (tq.ticker_adjustments, ticker_series.TICKER_ADJUSTMENTS_SQL),
    "ticker_longest_runs": (tq.ticker_longest_runs, ticker_series.TICKER_LONGEST_RUNS_SQL),
    "ticker_peers": (tq.ticker_peers, ticker_series.TICKER_PEERS_SQL),
    "quote_file_summary": (tq.quote_file_summary, stocks.QUOTE_FILE_SUMMARY_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    tables = data_dir(scale)
    df = job(spark, tables)
    columns, expected = duck_rows(sql, tables)
    assert df.columns == columns
    assert_same_rows([tuple(r) for r in df.collect()], expected)


# Strict jobs fail on the first unreadable value they meet.
FAILING = [tq.car_avg_price, tq.car_budget_listings, tq.stock_monthly_avg_close,
           tq.stock_open_at_most, tq.parse_month_value]


@pytest.mark.parametrize("job", FAILING, ids=lambda f: f.__name__)
def test_strict_jobs_fail_on_real_tables(spark, job):
    with pytest.raises(PySparkException, match="in line: |of line: "):
        job(spark, data_dir("sf0.01")).collect()
