with counted as (
    select *, count(distinct sector_code) over (partition by region_id, quarter_start) as sectors
    from ingest_quarterly_accounts
)
select
    region_id,
    min(quarter_start) as first_quarter,
    max(quarter_start) as last_quarter,
    count(distinct quarter_start) as quarter_count,
    date_diff('quarter', first_quarter, last_quarter) + 1 - quarter_count as missing_quarters,
    count(distinct quarter_start) filter (sectors != 23) as uneven_quarters,
    count(*) as row_count,
    count(*) - count(distinct (quarter_start, sector_code)) as revision_rows,
    count(*) - count(amount) as marker_rows
from counted
group by region_id
