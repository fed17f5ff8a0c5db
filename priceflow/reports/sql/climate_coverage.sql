with aged as (
    select *, date_diff('month', ref_month, max(ref_month) over ()) as age from climate_region_fact
)
select
    region_id, region_name,
    max(ref_month) filter (recorded_days > 0) as last_data_month,
    max(ref_month) filter (is_closed) as last_closed_month,
    max(recorded_days - aged.provisional_days) filter (age = 0) as official_days,
    max(aged.provisional_days) filter (age = 0) as provisional_days,
    avg(coverage) filter (age < 12) as coverage_12m
from aged
join survey_regions using (region_id)
group by all
