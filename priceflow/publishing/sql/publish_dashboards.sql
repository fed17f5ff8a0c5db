with points as (
    select
        region_id, 'kpi' as section, 1 as place,
        (select max(ref_month) from national_inflation)::varchar as label,
        broad_12m_pct as value_1,
        low_income_12m_pct as value_2
    from survey_regions
    left join regional_comparison using (region_id)
    union all select region_id, 'sectors', position, category_name, rate_12m_pct, null from sector_inflation
    union all
    select region_id, 'history', epoch(ref_month), ref_month::varchar, broad_12m_pct, low_income_12m_pct
    from headline_rates
    union all
    select region_id, 'seasonality', month_no, month_no::varchar, headline_pct, food_pct from seasonality_profile
    union all
    select region_id, 'purchasing_power', epoch(ref_month), ref_month::varchar, power_of_100, null from purchasing_power
)
select
    region_id, section, (row_number() over (partition by region_id, section order by place))::int as position, label,
    value_1, value_2
from points
semi join survey_regions using (region_id)
