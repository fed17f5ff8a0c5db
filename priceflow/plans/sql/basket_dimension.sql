with coverage as (
    select index_name, category_code, source_id, min(ref_month) as first_month, max(ref_month) as last_month
    from inflation_monthly
    group by all
),
numbered as (
    select *, row_number() over (
        partition by source_id, category_code order by ingested_at, category_name, category_id, parent_code nulls first
    ) as place
    from basket_categories
),
started as (
    select
        index_name, category_code, source_id, last_month, parent_code,
        coalesce(place, 1)::int as version_no,
        coalesce(trim(category_name), 'General index') as category_name,
        coalesce(category_level, 'headline') as category_level,
        if(version_no = 1, first_month, greatest(
            first_month, least(last_month, date_trunc('month', ingested_at at time zone 'America/Sao_Paulo')::date)
        )) as valid_from
    from coverage
    left join numbered using (source_id, category_code)
),
ended as (
    select *, coalesce(
        lead(valid_from) over (partition by index_name, category_code, source_id order by version_no),
        (last_month + interval 1 month)::date
    ) as ends
    from started
),
weights as (
    select index_name as of_index, category_code as code, ref_month, weight_pct
    from inflation_monthly
    where region_id = 1
)
select
    concat_ws('-', index_name, category_code, source_id, version_no) as version_id,
    index_name, category_code, source_id, version_no, category_name, parent_code, category_level, valid_from,
    if(ends > (select max(last_month) from coverage where index_name = ended.index_name), null, ends) as valid_to,
    (select weight_pct from weights where of_index = index_name and code = category_code and ref_month = valid_from)
        as first_weight_pct,
    (
        select weight_pct
        from weights
        where of_index = index_name and code = category_code and ref_month = ends - interval 1 month
    )
        as last_weight_pct
from ended
where valid_from < ends
