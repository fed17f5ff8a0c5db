with newest as (
    select *
    from ingest_country_indicators
    qualify row_number() over (
        partition by country_code, indicator, ref_year order by ingested_at desc, response_id desc
    ) = 1
)
select
    country_code, ref_year,
    max(country_name) as country_name,
    max(obs_value) filter (indicator = 'NY.GDP.MKTP.KD.ZG') as growth_pct,
    max(obs_value) filter (indicator = 'NY.GDP.MKTP.CD') as nominal_gdp
from newest
group by country_code, ref_year
