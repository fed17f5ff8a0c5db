select
    station_id, obs_date, is_official,
    if(isnan(columns('^(temp|rain|humidity)_.*')), null, columns('^(temp|rain|humidity)_.*')) as "\0"
from station_days
where is_official or obs_date > (select max(obs_date) from station_days where is_official)
qualify row_number() over (partition by station_id, obs_date order by ingested_at desc, reading_id desc) = 1
