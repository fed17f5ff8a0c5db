with days as (
    select *
    from ingest_policy_rates
    qualify row_number() over (
        partition by market, rate_date order by ingested_at desc, response_id desc, daily_pct desc
    ) = 1
),
grid as (
    select market, unnest(generate_series(
        date_trunc('month', min(rate_date)), date_trunc('month', max(rate_date)), interval 1 month
    ))::date as ref_month
    from days
    group by market
),
months as (
    select
        grid.market, ref_month,
        count(rate_date)::int as rate_days,
        avg(daily_pct) as mean_daily_pct,
        100 * (product(1 + daily_pct / 100) - 1) as month_pct,
        arg_max(annual_pct, rate_date) as end_annual_pct
    from grid
    left join days on days.market = grid.market and date_trunc('month', rate_date) = ref_month
    group by all
)
select
    *,
    end_annual_pct - lag(end_annual_pct) over series as change_points,
    end_annual_pct - lag(end_annual_pct, 12) over series as change_12m_points,
    avg(end_annual_pct) over (series rows 2 preceding) as mean_3m,
    avg(end_annual_pct) over (series rows 5 preceding) as mean_6m,
    avg(end_annual_pct) over twelve as mean_12m,
    if(
        count(month_pct) over twelve = 12, 100 * (product(1 + month_pct / 100) over twelve - 1), null
    ) as compound_12m_pct
from months
window series as (partition by market order by ref_month), twelve as (series rows 11 preceding)
