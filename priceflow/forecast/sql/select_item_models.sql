with months as (
    select distinct target_month, dense_rank() over (order by target_month) <= 24 as is_early from baseline_backtest
),
choices as (
    select item_code, model_name as chosen_model
    from comparable_errors
    join months using (target_month)
    where is_early
    group by item_code, model_name
    qualify row_number() over (partition by item_code order by round(avg(miss), 10), model_name) = 1
)
select region_id, item_code, target_month, chosen_model, model_name as used_model, predicted_pct, actual_pct
from baseline_backtest
join months using (target_month)
left join choices using (item_code)
where not is_early and (model_name = 'naive' or (model_name = chosen_model and predicted_pct is not null))
qualify row_number() over (partition by region_id, item_code, target_month order by model_name = 'naive') = 1
