-- The cells of all price-index responses, typed as observations.
select
    try_cast(subject as int) as source_id,
    try_strptime(period, '%Y%m')::date as ref_month,
    territory_level, region_id, variable_id,
    try_cast(category as bigint) as category_id,
    unit_code,
    if(is_marker, null, try_cast(raw_value as decimal(28, 13))) as obs_value,
    raw_value, response_id,
    fetched_at as ingested_at
from statistical_cells
where feed = 'price_index'
