with points as (
    select ref_month, dense_rank() over (order by region_id) as n, temp_mean from climate_region_fact qualify n <= 4
    union all by name
    select ref_month, dense_rank() over (order by station_id) as n, spi from climate_hub_fact qualify n <= 5
    union all by name
    select ref_month, anomaly, warm, cold from ocean_phase_fact where ocean_zone = 'MAIN'
)
select
    ref_month,
    max(temp_mean) filter (n = 1) as temp_1, max(temp_mean) filter (n = 2) as temp_2,
    max(temp_mean) filter (n = 3) as temp_3, max(temp_mean) filter (n = 4) as temp_4,
    max(spi) filter (n = 1) as spi_1, max(spi) filter (n = 2) as spi_2, max(spi) filter (n = 3) as spi_3,
    max(spi) filter (n = 4) as spi_4, max(spi) filter (n = 5) as spi_5,
    max(anomaly) as ocean_anomaly, max(warm) as ocean_warm, -max(cold) as ocean_cold
from points
where year(ref_month) >= 2006
group by ref_month
