-- What each price-index response holds, leaving aside how much was asked for.
with counted as (
    select
        response_id,
        count(*) as records,
        bool_and(is_readable) as all_readable,
        bool_and(period = asked_period) as in_month,
        count(distinct region_id) as regions,
        list_sort(list(distinct variable_id)) as variables,
        count(distinct coalesce(category, '')) as categories,
        count(distinct (region_id, variable_id, category)) as combinations
    from statistical_cells
    group by response_id
)
select
    response_id, subject, asked_period, asked_keys, expected_count, in_month, regions, categories,
    coalesce(records, 0) as record_count,
    coalesce(
        json_type(doc) = 'ARRAY'
        and coalesce(all_readable, true)
        and subject in ('1419', '1737', '2938', '7060', '7063')
        and regexp_full_match(asked_period, '\d{4}(0[1-9]|1[0-2])'),
        false
    ) as is_readable,
    records = combinations and records = regions * len(variables) * categories and variables = case subject
        when '1737' then [63, 69, 2263, 2264, 2265, 2266]
        when '2938' then [63, 66, 69]
        when '7063' then [44, 45, 68, 2292]
        else [63, 66, 69, 2265]
    end as is_whole
from json_responses
left join counted using (response_id)
where feed = 'price_index'
