with grid as (
    select symbol, (max(ingested_at) at time zone 'UTC')::date as fetched_on, unnest(generate_series(
        date_trunc('month', min(quote_date)), date_trunc('month', max(quote_date)), interval 1 month
    ))::date as ref_month
    from ingest_commodity_quotes
    where is_observed
    group by symbol
),
months as (
    select
        grid.symbol, ref_month,
        last_day(ref_month) < fetched_on as is_closed,
        count(quote_date)::int as quote_count,
        count(price)::int as observed_count,
        avg(price) as mean_price,
        (arg_max(price, quote_date) filter (is_observed))::double as close_price,
        min(price)::double as min_price,
        max(price)::double as max_price,
        stddev_samp(price) as stddev_price
    from grid
    left join ingest_commodity_quotes quotes on quotes.symbol = grid.symbol
        and date_trunc('month', quote_date) = ref_month
    group by all
),
changed as (
    select
        *,
        100 * (mean_price / nullif(lag(mean_price) over series, 0) - 1) as change_pct,
        100 * (mean_price / nullif(lag(mean_price, 12) over series, 0) - 1) as change_12m_pct
    from months
    window series as (partition by symbol order by ref_month)
)
select
    *,
    avg(mean_price) over (series rows 2 preceding) as mean_3m,
    avg(mean_price) over (series rows 5 preceding) as mean_6m,
    avg(mean_price) over (series rows 11 preceding) as mean_12m,
    stddev_samp(change_pct) over (series rows 11 preceding) as volatility_pct,
    (change_pct - avg(change_pct) over year_before) / nullif(stddev_samp(change_pct) over year_before, 0) as z_score,
    coalesce(z_score >= 2, false) as is_shock
from changed
window series as (partition by symbol order by ref_month),
year_before as (series rows between 12 preceding and 1 preceding)
