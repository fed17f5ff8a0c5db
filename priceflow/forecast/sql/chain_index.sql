select
    region_id, item_code, ref_month,
    if(bool_and(y is not null) over series, 100 * product(1 + y / 100) over series, null) as chained_level
from forecast_panel
window series as (partition by region_id, item_code order by ref_month)
