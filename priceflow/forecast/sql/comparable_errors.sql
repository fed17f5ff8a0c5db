-- The errors of the baselines wherever all six have a prediction.
select *, abs(predicted_pct - actual_pct) as miss
from baseline_backtest
qualify count(predicted_pct) over (partition by region_id, item_code, origin_month) = 6
