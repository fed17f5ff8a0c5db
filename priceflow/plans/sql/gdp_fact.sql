with amounts as (
    select region_id, sector_code, quarter_start, amount
    from ingest_quarterly_accounts
    qualify row_number() over (
        partition by region_id, sector_code, quarter_start order by ingested_at desc, response_id desc
    ) = 1
),
sectors as (
    select region_id, sector_code, map(list(quarter_start), list(amount)) as by_quarter from amounts group by all
),
totals as (
    select region_id, by_quarter as total_by_quarter from sectors where sector_code = '90707'
),
months as (
    select region_id, unnest(generate_series(
        min(quarter_start), least(max(quarter_start) + interval 7 month, date '2026-11-01'), interval 1 month
    ))::date as ref_month
    from amounts
    group by region_id
)
select
    region_id, sector_code, ref_month,
    date_trunc('quarter', ref_month)::date as quarter_start,
    by_quarter[quarter_start] as amount,
    100 * (amount / nullif(by_quarter[(quarter_start - interval 1 year)::date], 0) - 1) as yoy_pct,
    100 * amount / nullif(total_by_quarter[quarter_start], 0) as share_pct,
    date_trunc('quarter', ref_month - interval 5 month)::date as published_quarter,
    by_quarter[published_quarter] as published_amount,
    100 * (
        published_amount / nullif(by_quarter[(published_quarter - interval 1 year)::date], 0) - 1
    ) as published_yoy_pct,
    by_quarter[(published_quarter - interval 3 month)::date] as prior_amount,
    by_quarter[(published_quarter - interval 6 month)::date] as second_prior_amount
from sectors
join months using (region_id)
left join totals using (region_id)
