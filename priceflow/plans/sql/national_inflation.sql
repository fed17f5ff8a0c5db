select ref_month, rate_12m_pct, index_level
from inflation_monthly
where index_name = 'broad' and category_code = '7169' and region_id = 1
