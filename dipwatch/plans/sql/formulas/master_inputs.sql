-- The features of a master row, by name.
MAP {
    'close_price': close_price, 'volume': volume, 'daily_return': daily_return, 'volatility_7d': volatility_7d,
    'negative_pct': negative_pct, 'trend_value': trend_value, 'hotfix_count': hotfix_count,
    'crisis_index': crisis_index, 'crisis_index_scaled': crisis_index_scaled, 'market_cap': market_cap,
    'log_volume': log_volume, 'log_market_cap': log_market_cap, 'ema_5_return': ema_5_return, 'ema_3_neg': ema_3_neg,
    'panic_signal': panic_signal, 'crisis_volume_ratio': crisis_volume_ratio, 'neg_ratio_pct_chg': neg_ratio_pct_chg
} AS inputs
