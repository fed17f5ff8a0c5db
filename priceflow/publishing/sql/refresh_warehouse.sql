select 'survey_regions' as table_name, count(*) as row_count from survey_regions
union all select 'month_calendar', count(*) from month_calendar
union all select 'basket_dimension', count(*) from basket_dimension
union all select 'inflation_fact', count(*) from inflation_fact
union all select 'product_price_history', count(*) from product_price_history
union all select 'repricing_fact', count(*) from repricing_fact
union all select 'macro_fact', count(*) from macro_fact
union all select 'wage_fact', count(*) from wage_fact
union all select 'climate_region_fact', count(*) from climate_region_fact
union all select 'climate_hub_fact', count(*) from climate_hub_fact
union all select 'ocean_phase_fact', count(*) from ocean_phase_fact
