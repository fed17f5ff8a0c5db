select
    index_name, category_code, region_id, ref_month,
    (row_number() over (partition by index_name, category_code, region_id order by ref_month desc))::int as recency,
    category_name, change_pct, rate_12m_pct
from inflation_fact
join basket_dimension using (index_name, category_code, version_id)
qualify recency <= 12
