with held as (
    select distinct region_id, ref_month from index_observations where source_id in (2938, 1419, 7060)
),
due as (
    select region_id, unnest(generate_series(min(ref_month), date '2026-10-01', interval 1 month))::date as ref_month
    from held
    group by region_id
),
wanted as (
    select
        region_id, ref_month,
        case when year(ref_month) <= 2011 then 2938 when year(ref_month) <= 2019 then 1419 else 7060 end as source_id,
        12 * year(ref_month) + month(ref_month) - row_number() over (partition by region_id order by ref_month) as run
    from due
    where ref_month >= date '2006-07-01'
        and (ref_month >= date '2026-07-01' or (region_id, ref_month) not in (select (region_id, ref_month) from held))
)
select region_id, source_id, min(ref_month) as first_month, max(ref_month) as last_month, count(*)::int as month_count
from wanted
group by region_id, source_id, run
