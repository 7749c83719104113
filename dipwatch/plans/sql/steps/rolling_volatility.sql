-- Each ticker's returns and volatility.
SELECT ticker, date, daily_return, volatility_7d FROM finance_backfill
