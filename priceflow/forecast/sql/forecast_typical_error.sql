with misses as (
    select item_code as code, model_name as model, abs(predicted_pct - actual_pct) as miss
    from baseline_backtest
    qualify dense_rank() over (order by origin_month desc) <= 12
),
pairs as (
    select
        item_code,
        unnest(['naive', 'seasonal_naive', 'linear_level', 'linear_trend', 'log_level', 'log_trend']) as model_name
    from (select distinct item_code from forecast_panel)
),
errors as (
    select
        *,
        (select avg(miss) from misses where model = model_name and code = item_code) as of_item,
        (select avg(miss) from misses where model = model_name and code[1] = item_code[1]) as of_group,
        (select avg(miss) from misses where model = model_name) as of_all
    from pairs
)
select
    item_code, model_name,
    coalesce(of_item, of_group, of_all) as typical_error_pct,
    case
        when of_item is not null then 'item'
        when of_group is not null then 'group'
        when of_all is not null then 'all'
    end as basis
from errors
