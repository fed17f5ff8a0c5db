with dryness as (
    select item_code, ref_month as dry_month,
        case when avg(spi) < -2 then 'extreme' when avg(spi) < -1.5 then 'severe' when avg(spi) < -1 then 'moderate'
            else 'none' end as drought_class
    from climate_hub_fact
    join (select distinct station_id, unnest(item_codes) as item_code from weather_stations) using (station_id)
    where is_closed and spi is not null
    group by item_code, ref_month
),
classes as (
    select item_code, region_id, date_diff('month', dry_month, ref_month)::int as lag_months, drought_class,
        count(*) as month_count, avg(change_pct) as mean_change_pct, max(change_pct) as max_change_pct
    from inflation_monthly
    join dryness on item_code = category_code and dry_month between ref_month - interval 3 month and ref_month
    where index_name = 'broad' and change_pct is not null
    group by all
)
select classes.*, usual.mean_change_pct as baseline_change_pct,
    classes.mean_change_pct - usual.mean_change_pct as excess_points
from classes
left join (from classes where drought_class = 'none') as usual using (item_code, region_id, lag_months)
