with growth as (
    select distinct region_id, quarter_start, yoy_pct as nominal_growth_pct
    from gdp_fact
    where sector_code = '90707' and amount is not null
),
quarters as (
    select
        region_id as measured_in, date_trunc('quarter', ref_month)::date as first_month,
        100 * (product(1 + change_pct / 100) - 1) as quarter_inflation_pct,
        if(count(rate_12m_pct) = 3, avg(rate_12m_pct), null) as inflation_12m_pct
    from inflation_monthly
    where index_name = 'broad' and category_code = '7169'
    group by measured_in, first_month
    having count(change_pct) = 3
)
select
    growth.*, quarter_inflation_pct, inflation_12m_pct,
    case when measured_in = region_id then 'local' when measured_in = 1 then 'national' end as inflation_origin,
    100 * ((1 + nominal_growth_pct / 100) / nullif(1 + inflation_12m_pct / 100, 0) - 1) as real_growth_pct,
    case when real_growth_pct < 0 then 'contraction' when real_growth_pct >= 0 then 'expansion' end as phase
from growth
left join quarters on first_month = quarter_start and measured_in in (region_id, 1)
qualify row_number() over (partition by region_id, quarter_start order by measured_in = region_id desc) = 1
