select
    request_id,
    (row_number() over (partition by request_id order by length(item_name), item_name, item_code))::int as position,
    item_code, item_name, group_name
from (select distinct request_id, search_text from price_requests)
join item_catalog on contains(lower(item_name), lower(trim(search_text)))
qualify position <= 10
