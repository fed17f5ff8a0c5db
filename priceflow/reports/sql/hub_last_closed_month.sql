select station_id, hub_name, state_code, ref_month, temp_mean, temp_anomaly, rain_mm, rain_anomaly, spi, coverage
from climate_hub_fact
join weather_stations using (station_id, hub_name)
where is_closed
qualify ref_month = max(ref_month) over (partition by station_id)
