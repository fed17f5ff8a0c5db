with texts as (
    select
        nullif(trim(coalesce(filled['CD_ESTACAO'], filled['estacao_id'], filled['STATION_ID'])), '') as station_id,
        try_strptime(
            left(coalesce(filled['DT_MEDICAO'], filled['data_referencia'], filled['DATE'], filled['DATETIME']), 10),
            '%Y-%m-%d'
        )::date as obs_date,
        try_cast([
            coalesce(filled['TEM_MIN'], filled['temp_min'], filled['MIN_TEMP']),
            coalesce(filled['TEM_MAX'], filled['temp_max'], filled['MAX_TEMP']),
            coalesce(filled['TEM_MED'], filled['temp_media'], filled['TEMP']),
            coalesce(filled['CHUVA'], filled['precipitacao_total_mm'], filled['PRECIPITACAO_TOTAL'], filled['RAIN']),
            coalesce(filled['UMD_MED'], filled['umidade_relativa_media_pct'], filled['HUMI']),
            coalesce(filled['UMD_MIN'], filled['umidade_relativa_min_pct'], filled['MIN_RH'])
        ] as double[]) as numbers,
        fetched_at, response_id, place
    from station_entries
    where feed = 'station_daily'
),
readings as (
    select *, [if(isfinite(n) and n not in (-9999, 9999, 9999.9), n, null) for n in numbers] as m from texts
)
select
    station_id, obs_date,
    m[1] as temp_min,
    m[2] as temp_max,
    coalesce(m[3], round((m[1]::decimal(18, 8) + m[2]::decimal(18, 8)) * 0.5, 2)::double) as temp_mean,
    m[4] as rain_mm,
    m[5] as humidity_mean,
    m[6] as humidity_min,
    fetched_at as updated_at
from readings
where station_id is not null and obs_date is not null
qualify row_number() over (partition by station_id, obs_date order by fetched_at desc, response_id desc, place) = 1
