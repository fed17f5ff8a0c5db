-- The entries of station lists and daily readings, as maps of their filled fields.
with listed as (
    select *, json_extract(doc, '$[*]') as entries from json_responses where feed in ('station_list', 'station_daily')
),
numbered as (
    select
        response_id, feed, fetched_at, expected_count, unnest(entries) as entry,
        generate_subscripts(entries, 1) as place
    from listed
    where list_distinct([json_type(part) for part in entries]) = ['OBJECT']
)
select
    * exclude (entry),
    map_from_entries([pair for pair in map_entries(entry::map(varchar, varchar)) if pair.value != '']) as filled
from numbered
