-- `strip_accents` also removes marks of other scripts, so this holds for Latin text only.
with typed as (
    select distinct request_id, lower(strip_accents(trim(search_text))) as term from price_requests
),
matches as (
    select *, strpos(lower(strip_accents(display_name)), term) as match_at
    from typed
    join item_catalog on contains(lower(strip_accents(display_name)), term)
    where length(term) >= 2
)
select
    request_id,
    (
        row_number() over (partition by request_id order by match_at, length(display_name), item_name, item_code)
    )::int as position,
    item_code, display_name,
    match_at::int as match_at
from matches
qualify position <= 10
