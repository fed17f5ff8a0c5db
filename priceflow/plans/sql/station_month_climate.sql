with validity as (
    select
        station_id, ref_month,
        bool_or(is_valid and variable = 'temperature') as has_temp,
        bool_or(is_valid and variable = 'rain') as has_rain,
        bool_or(is_valid and variable = 'humidity') as has_humidity
    from weather_missing_runs
    group by all
)
select
    station_id, ref_month,
    count(obs_date)::int as recorded_days,
    (count(*) filter (not is_official))::int as provisional_days,
    avg(days.temp_mean) filter (has_temp) as temp_mean,
    stddev_samp(days.temp_mean) filter (has_temp) as temp_stddev,
    min(temp_min) filter (has_temp) as temp_min,
    max(temp_max) filter (has_temp) as temp_max,
    sum(days.rain_mm) filter (has_rain) as rain_mm,
    stddev_samp(days.rain_mm) filter (has_rain) as rain_stddev,
    (sum((days.rain_mm >= 1)::int) filter (has_rain))::int as rainy_days,
    avg(humidity_mean) filter (has_humidity) as humidity_mean
from validity
left join (
    select *, date_trunc('month', obs_date)::date as ref_month from weather_daily
) days using (station_id, ref_month)
group by station_id, ref_month
