with volumes as (
    select source_id, region_id, ref_month, count(distinct [variable_id, category_id]) as cells
    from index_observations
    group by all
),
usual as (
    select source_id, region_id, cells
    from volumes
    group by source_id, region_id, cells
    qualify row_number() over (partition by source_id, region_id order by count(*) desc, cells desc) = 1
),
unusual as (
    select source_id, count(distinct ref_month) as months
    from volumes
    anti join usual using (source_id, region_id, cells)
    group by all
)
select
    source_id,
    min(ref_month) as first_month,
    max(ref_month) as last_month,
    count(distinct ref_month) as month_count,
    date_diff('month', first_month, last_month) + 1 - month_count as missing_months,
    count(*) as row_count,
    count(*) - count(distinct (ref_month, region_id, variable_id, category_id)) as revision_rows,
    count(*) - count(obs_value) as marker_rows,
    count(distinct region_id) as region_count,
    count(distinct category_id) as category_count,
    coalesce(max(months), 0) as off_volume_months
from index_observations
left join unusual using (source_id)
group by source_id
