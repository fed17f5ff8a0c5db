select
    own.station_id, own.ref_month,
    avg(past.temp_mean) as temp_normal,
    count(past.temp_mean)::int as temp_years,
    if(temp_years >= 3, own.temp_mean - temp_normal, null) as temp_anomaly,
    avg(past.rain_mm) as rain_normal,
    count(past.rain_mm)::int as rain_years,
    if(rain_years >= 3, own.rain_mm - rain_normal, null) as rain_anomaly
from station_month_climate own
left join station_month_climate past
    on past.station_id = own.station_id and month(past.ref_month) = month(own.ref_month)
        and past.ref_month < own.ref_month
group by own.station_id, own.ref_month, own.temp_mean, own.rain_mm
