select
    symbol, frequency,
    min(quote_date) as first_date,
    max(quote_date) as last_date,
    count(quote_date) as row_count,
    count(quote_date) - count(price) as unobserved_rows,
    count(*) filter (price <= 0) as non_positive_rows
from commodity_catalog
left join ingest_commodity_quotes using (symbol)
group by all
