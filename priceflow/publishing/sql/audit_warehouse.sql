with tests(test_name, findings) as (
    select 'check_references', count(*) from check_references
    union all select 'check_value_rules', count(*) from check_value_rules
    union all select 'check_series_continuity', count(*) from check_series_continuity
    union all select 'check_complete_panels', count(*) from check_complete_panels
    union all select 'check_group_weights', count(*) from check_group_weights
    union all select 'check_rate_reconciliation', count(*) from check_rate_reconciliation
    union all select 'check_version_overlap', count(*) from check_version_overlap
    union all select 'check_unique_keys', count(*) from check_unique_keys where dataset like '%fact'
    union all select 'check_column_contracts', count(*) from check_column_contracts where violations > 0
    union all select 'check_spliced_series', count(*) from check_spliced_series where is_national_headline
    union all select 'check_publication_leakage', count(*) from check_publication_leakage
        where view_name = 'model' and leaking_rows > 0
    union all select 'check_sensitive_data', count(*) from check_sensitive_data where stage = 'stored'
    union all select 'check_freshness_volume', count(*) from check_freshness_volume where status != 'OK'
    union all select 'inflation_fact.ref_month', count(ref_month)
        from inflation_fact anti join month_calendar using (ref_month)
    union all select 'repricing_fact.ref_month', count(ref_month)
        from repricing_fact anti join month_calendar using (ref_month)
    union all select 'macro_fact.ref_month', count(ref_month)
        from macro_fact anti join month_calendar using (ref_month)
    union all select 'wage_fact.ref_month', count(ref_month)
        from wage_fact anti join month_calendar using (ref_month)
    union all select 'climate_region_fact.ref_month', count(ref_month)
        from climate_region_fact anti join month_calendar using (ref_month)
    union all select 'climate_hub_fact.ref_month', count(ref_month)
        from climate_hub_fact anti join month_calendar using (ref_month)
    union all select 'ocean_phase_fact.ref_month', count(ref_month)
        from ocean_phase_fact anti join month_calendar using (ref_month)
    union all select 'inflation_fact.region_id', count(region_id)
        from inflation_fact anti join survey_regions using (region_id)
    union all select 'wage_fact.region_id', count(region_id)
        from wage_fact anti join survey_regions using (region_id)
    union all select 'climate_region_fact.region_id', count(region_id)
        from climate_region_fact anti join survey_regions using (region_id)
    union all select 'inflation_fact.version_id', count(version_id)
        from inflation_fact anti join basket_dimension using (version_id)
)
select
    test_name, findings,
    case
        when findings = 0 then 'OK'
        when test_name = 'check_freshness_volume' and 'ERROR' not in (select status from check_freshness_volume)
            then 'WARN'
        else 'ERROR'
    end as status,
    findings > 0 and test_name != 'check_freshness_volume' as blocks_publication
from tests
