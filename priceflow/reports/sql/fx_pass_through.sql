with fits as (
    select
        category_code, region_id, date_diff('month', fx.ref_month, prices.ref_month)::int as lag_months,
        count(*) as pair_count,
        count(*) >= 3 and count(distinct prices.change_pct) > 1 and count(distinct fx.change_pct) > 1 as is_usable,
        if(is_usable, corr(prices.change_pct, fx.change_pct), null) as correlation,
        if(is_usable, regr_slope(prices.change_pct, fx.change_pct), null) as slope
    from inflation_monthly as prices
    join fx_monthly as fx on fx.ref_month between prices.ref_month - interval 6 month and prices.ref_month
    where index_name = 'broad' and market = 'HOME' and prices.change_pct is not null and fx.change_pct is not null
    group by category_code, region_id, lag_months
)
select
    * exclude (is_usable),
    correlation is not null and row_number() over (
        partition by category_code, region_id order by round(correlation, 9) desc nulls last, lag_months
    ) = 1 as is_peak_lag
from fits
