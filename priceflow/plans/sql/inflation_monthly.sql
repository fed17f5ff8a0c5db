with cells as (
    select
        if(source_id = 7063, 'low_income', 'broad') as index_name,
        category_code, region_id, ref_month, source_id, variable_id,
        obs_value::varchar::double as figure,
        (source_id != 1737, figure) as preference
    from current_observations
    where is_observed and category_code is not null and source_id in (1419, 1737, 2938, 7060, 7063)
        and variable_id in (44, 45, 63, 66, 68, 69, 2263, 2264, 2265, 2266, 2292)
),
months as (
    select
        index_name, category_code, region_id, ref_month,
        first(source_id order by source_id = 1737, source_id) as source_id,
        arg_max(figure, preference) filter (variable_id in (63, 44)) as change_pct,
        arg_max(figure, preference) filter (variable_id in (69, 68)) as ytd_pct,
        max(figure) filter (variable_id in (66, 45)) as weight_pct,
        max(figure) filter (variable_id = 2266) as index_level,
        arg_max(figure, preference) filter (variable_id in (2265, 2292)) as published
    from cells
    group by index_name, category_code, region_id, ref_month
)
select
    * exclude (published),
    if(
        count(change_pct) over twelve = 12, 100 * (product(1 + change_pct / 100) over twelve - 1), null
    ) as computed_12m_pct,
    coalesce(published, computed_12m_pct) as rate_12m_pct,
    case when published is not null then 'published' when computed_12m_pct is not null then 'computed' end
        as rate_origin
from months
window twelve as (
    partition by index_name, category_code, region_id order by ref_month range interval 11 month preceding
)
