with places as (
    select 'climate_region_fact' as dataset, region_id::varchar as series_key, * from climate_region_fact
    union all by name
    select 'climate_hub_fact' as dataset, station_id as series_key, * from climate_hub_fact
),
checked as (
    select
        dataset,
        unnest(
            ['temp_order', 'rain_negative', 'humidity_range', 'coverage_range', 'provisional_days', 'spi_range']
        ) as rule,
        series_key,
        ref_month as ref_date,
        unnest([
            temp_min > temp_max, rain_mm < 0, humidity_mean < 0 or humidity_mean > 100,
            coverage < 0 or coverage > 1, provisional_days > recorded_days, abs(spi) > 3
        ]) as is_broken
    from places
    union all
    select 'ocean_phase_fact', 'anomaly_range', ocean_zone, ref_month, abs(anomaly) > 4 from ocean_phase_fact
)
select dataset, rule, series_key, ref_date
from checked
where is_broken
