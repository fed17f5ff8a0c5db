select region_id, ref_month, change_pct as food_change_pct, temp_anomaly, spi
from inflation_monthly
join climate_region_fact using (region_id, ref_month)
where index_name = 'broad' and category_code = '1' and ref_month >= date '2016-08-01'
