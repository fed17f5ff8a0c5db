with versions as (
    select *, false as is_new from index_observations
    union all by name
    select *, true as is_new
    from price_records
    where response_id in (select response_id from validate_price_responses where verdict = 'accepted')
)
select * exclude (is_new)
from versions
qualify is_new and raw_value is distinct from lag(raw_value) over (
    partition by source_id, ref_month, region_id, variable_id, category_id order by ingested_at, response_id
)
