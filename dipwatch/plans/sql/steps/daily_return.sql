-- Each ticker's closes and returns.
SELECT ticker, date, close_price, daily_return FROM finance_backfill
