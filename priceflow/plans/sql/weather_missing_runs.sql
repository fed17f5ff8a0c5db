with days as (
    select station_id, unnest(generate_series(
        date_trunc('month', min(obs_date)), last_day(max(obs_date)), interval 1 day
    ))::date as obs_date
    from weather_daily
    group by station_id
),
measured as (
    select
        station_id, obs_date,
        date_trunc('month', obs_date)::date as ref_month,
        unnest(['temperature', 'humidity', 'rain']) as variable,
        unnest([temp_mean, humidity_mean, rain_mm]) as figure
    from days
    left join weather_daily using (station_id, obs_date)
),
-- The days of one outage have the same number of measured days before them.
marked as (
    select *, count(figure) over (partition by station_id, ref_month, variable order by obs_date) as outage
    from measured
    where variable = 'rain' or obs_date <= (select max(obs_date) from weather_daily)
),
outages as (
    select station_id, ref_month, variable, outage, count(*) - count(figure) as days from marked group by all
)
select
    station_id, ref_month, variable,
    sum(days)::int as missing_days,
    max(days)::int as longest_run,
    missing_days <= 5 and longest_run <= 3 as is_valid
from outages
group by station_id, ref_month, variable
