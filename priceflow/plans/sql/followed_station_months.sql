-- Everything that is known per month about the stations that are followed.
select *
from station_month_climate
join station_anomalies using (station_id, ref_month)
join drought_index using (station_id, ref_month)
join weather_stations using (station_id)
left join (
    select station_id, max(obs_date) as measured_until from station_days where is_official group by all
) using (station_id)
