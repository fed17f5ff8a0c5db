with changes as (
    select region_id, category_code as item_code, ref_month, change_pct as y
    from inflation_fact
    where index_name = 'broad' and category_level = 'leaf'
),
grid as (
    select
        region_id, item_code,
        unnest(generate_series(min(ref_month), max(ref_month), interval 1 month))::date as ref_month
    from changes
    group by region_id, item_code
)
select
    region_id, item_code, ref_month,
    left(item_code, 2) as subgroup,
    y,
    lag(y) over series as y_lag_1,
    lag(y, 2) over series as y_lag_2,
    if(count(y) over three = 3, avg(y) over three, null) as mean_3m,
    if(count(y) over six = 6, avg(y) over six, null) as mean_6m,
    if(count(y) over twelve = 12, avg(y) over twelve, null) as mean_12m,
    if(count(y) over twelve = 12, stddev_samp(y) over twelve, null) as stddev_12m,
    lead(y) over series as target,
    (ref_month + interval 1 month)::date as target_month,
    month(target_month)::int as target_month_no
from grid
left join changes using (region_id, item_code, ref_month)
window
    series as (partition by region_id, item_code order by ref_month),
    three as (series rows 2 preceding),
    six as (series rows 5 preceding),
    twelve as (series rows 11 preceding)
