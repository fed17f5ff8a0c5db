-- Both indices' 12-month rates per region, for all months.
select
    region_id, ref_month,
    max(rate_12m_pct) filter (index_name = 'broad') as broad_12m_pct,
    max(rate_12m_pct) filter (index_name = 'low_income') as low_income_12m_pct
from inflation_monthly
where category_code = '7169'
group by all
