-- The cells of price-index and accounts responses, and whether each is readable.
with cells as (
    select response_id, feed, subject, asked_period, fetched_at, unnest(json_extract(doc, '$[*]')) as cell
    from json_responses
    where feed in ('price_index', 'accounts')
)
select
    response_id, feed, subject, asked_period, fetched_at,
    cell ->> 'D3C' as period,
    try_cast(cell ->> 'NC' as int) as territory_level,
    try_cast(cell ->> 'D1C' as bigint) as region_id,
    try_cast(cell ->> 'D2C' as int) as variable_id,
    cell ->> 'D4C' as category,
    try_cast(cell ->> 'MC' as int) as unit_code,
    cell ->> 'V' as raw_value,
    raw_value in ('...', '..', '-', 'X') as is_marker,
    coalesce(
        list_sort(json_keys(cell)) = if(
            feed = 'price_index' and subject = '1737',
            ['D1C', 'D2C', 'D3C', 'MC', 'NC', 'V'],
            ['D1C', 'D2C', 'D3C', 'D4C', 'MC', 'NC', 'V']
        )
        and list_distinct(json_type(cell, '$.*')) = ['VARCHAR']
        and regexp_full_match(concat_ws(' ', cell ->> 'NC', cell ->> 'D1C', cell ->> 'D2C', category), '\d+( \d+)+')
        and regexp_full_match(cell ->> 'MC', '\d*')
        and regexp_full_match(period, if(feed = 'accounts', '\d{4}0[1-4]', '\d{4}(0[1-9]|1[0-2])'))
        and (is_marker or regexp_full_match(raw_value, '-?\d{1,15}(\.\d+)?')),
        false
    ) as is_readable
from cells
