with grid as (
    select market, unnest(generate_series(
        date_trunc('month', min(quote_date)), date_trunc('month', max(quote_date)), interval 1 month
    ))::date as ref_month
    from fx_daily_closes
    group by market
),
months as (
    select
        grid.market, ref_month,
        count(ask)::int as fx_days,
        avg(ask) as mean_ask,
        arg_max(ask, quote_date)::double as close_ask,
        min(ask)::double as min_ask,
        max(ask)::double as max_ask,
        stddev_samp(ask) as stddev_ask,
        avg(spread) as mean_spread
    from grid
    left join fx_daily_closes closes on closes.market = grid.market and date_trunc('month', quote_date) = ref_month
    group by all
),
changed as (
    select
        *,
        100 * (mean_ask / lag(mean_ask) over series - 1) as change_pct,
        100 * (mean_ask / lag(mean_ask, 12) over series - 1) as change_12m_pct
    from months
    window series as (partition by market order by ref_month)
)
select
    *,
    avg(mean_ask) over (series rows 2 preceding) as mean_3m,
    avg(mean_ask) over (series rows 5 preceding) as mean_6m,
    avg(mean_ask) over (series rows 11 preceding) as mean_12m,
    stddev_samp(change_pct) over (series rows 11 preceding) as volatility_pct
from changed
window series as (partition by market order by ref_month)
