with cases as (
    select region_id, item_code, ref_month as origin_month, target_month, y as naive, target as actual_pct
    from forecast_panel
    where target is not null
    qualify dense_rank() over (order by ref_month desc) <= 36
),
steps as (
    select region_id, item_code, origin_month, y, 24 - date_diff('month', ref_month, origin_month) as t
    from cases
    join forecast_panel using (region_id, item_code)
    where t between 1 and 24
),
levels as (
    select *, 100 * product(1 + y / 100) over (partition by region_id, item_code, origin_month order by t) as level
    from steps
),
fits as (
    select
        region_id, item_code, origin_month,
        max(level) filter (t = 24) as last_level,
        regr_intercept(level, t) + 24 * regr_slope(level, t) as line_24,
        regr_intercept(level, t) + 25 * regr_slope(level, t) as line_25,
        regr_intercept(level, ln(t)) + ln(24) * regr_slope(level, ln(t)) as curve_24,
        regr_intercept(level, ln(t)) + ln(25) * regr_slope(level, ln(t)) as curve_25
    from levels
    group by all
    having count(y) = 24
)
select
    region_id, item_code, origin_month, target_month,
    unnest(['naive', 'seasonal_naive', 'linear_level', 'linear_trend', 'log_level', 'log_trend']) as model_name,
    unnest([
        naive,
        y,
        100 * (line_25 / nullif(last_level, 0) - 1),
        100 * (line_25 / nullif(line_24, 0) - 1),
        100 * (curve_25 / nullif(last_level, 0) - 1),
        100 * (curve_25 / nullif(curve_24, 0) - 1)
    ]) as predicted_pct,
    actual_pct
from cases
left join fits using (region_id, item_code, origin_month)
left join (select * from steps where t = 13) using (region_id, item_code, origin_month)
