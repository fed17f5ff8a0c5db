-- The categories of every accepted basket response.
with classifications as (
    select *, unnest(json_extract(doc, '$.classificacoes[*]')) as classification
    from json_responses
    where feed = 'basket'
),
listed as (
    select *, json_extract(classification, '$.categorias[*]') as entries
    from classifications
    where (classification ->> 'id') = '315'
),
labelled as (
    select *, unnest(entries) as entry, generate_subscripts(entries, 1) as place
    from listed
    where abs(len(entries) - expected_count) <= 0.05 * expected_count
)
select
    response_id, fetched_at, place,
    strptime(doc ->> '$.periodicidade.inicio', '%Y%m')::date as first_month,
    strptime(doc ->> '$.periodicidade.fim', '%Y%m')::date as last_month,
    try_cast(subject as int) as source_id,
    (entry ->> 'id')::bigint as category_id,
    entry ->> 'nome' as label,
    if(contains(label, '.'), trim(split_part(label, '.', 1)), '7169') as category_code,
    trim(substr(label, strpos(label, '.') + 1)) as category_name,
    case if(category_code = '7169', 0, length(category_code))
        when 1 then 'group' when 2 then 'subgroup' when 4 then 'item' when 7 then 'leaf' else 'headline'
    end as category_level,
    left(category_code, case category_level when 'subgroup' then 1 when 'item' then 2 when 'leaf' then 4 end)
        as parent_code
from labelled
