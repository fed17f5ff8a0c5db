with markets as (
    select ref_month, fx_change_pct, interest_month_pct from macro_fact where market = 'HOME' and is_closed
),
phases as (
    select published_month, columns('^(warm|cold).*')::double as "\0" from ocean_phase_fact where ocean_zone = 'MAIN'
),
farms as (
    select
        item_code, (ref_month + interval 1 month)::date as ref_month, avg(temp_anomaly) as hub_temp_anomaly,
        avg(spi) as hub_spi
    from climate_hub_fact
    join weather_stations using (station_id)
    join (select distinct item_code from forecast_panel) on list_contains(item_codes, item_code)
    where is_closed
    group by all
)
select
    region_id, item_code, ref_month, fx_change_pct, interest_month_pct, warm, cold, warm_lag_3, cold_lag_3,
    warm_lag_6, cold_lag_6, warm_lag_9, cold_lag_9, warm_lag_12, cold_lag_12, hub_temp_anomaly, hub_spi
from forecast_panel
left join markets using (ref_month)
left join farms using (item_code, ref_month)
asof left join phases on published_month <= ref_month
