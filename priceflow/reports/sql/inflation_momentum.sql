select
    index_name, category_code, region_id, ref_month, rate_12m_pct,
    lag(rate_12m_pct, 3) over series as earlier_pct,
    case
        when earlier_pct is null then null
        when round(rate_12m_pct - earlier_pct, 4) > 0.2 then 'faster'
        when round(rate_12m_pct - earlier_pct, 4) < -0.2 then 'slower'
        else 'steady'
    end as trend
from inflation_monthly
where rate_12m_pct is not null
window series as (partition by index_name, category_code, region_id order by ref_month)
qualify lead(ref_month) over series is null
