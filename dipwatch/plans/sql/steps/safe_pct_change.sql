-- The relative change of the history's negative share.
SELECT game_id, obs_date, negative_pct, neg_ratio_pct_chg FROM history_features
