-- Each change once, with its images as maps `old_row` and `new_row` from which personal data is gone.
with parsed as (
    select
        *,
        try(before_image::json::map(varchar, varchar)) as sent_before,
        try(after_image::json::map(varchar, varchar)) as sent_after
    from (select distinct * from shop_changes)
),
filled as (
    select *, [
        sent_before,
        map_from_entries([
            {'key': field.key, 'value': if(field.value = '__unchanged__', sent_before[field.key], field.value)}
            for field in map_entries(sent_after)
        ])
    ] as images
    from parsed
),
-- The key of an HMAC, padded to one block and masked as RFC 2104 has it.
pads as (
    select
        unhex(string_agg(printf('%02x', xor(ascii('demo-secret'[i]), 54)), '' order by i)) as inner_pad,
        unhex(string_agg(printf('%02x', xor(ascii('demo-secret'[i]), 92)), '' order by i)) as outer_pad
    from generate_series(1, 64) bytes(i)
),
masked as (
    select filled.*, [
        map_from_entries(list_sort(case
            when table_name != 'shop' or image is null then map_entries(image)
            else list_concat(
                [field for field in map_entries(image) if field.key in ('id', 'region_id', 'group_code', 'created_at')],
                if(image['tax_id'] is null, [], [{
                    'key': 'tax_hash',
                    'value': sha256(outer_pad || unhex(sha256(inner_pad || encode(image['tax_id']))))
                }])
            )
        end))
        for image in images
    ] as cleaned
    from filled, pads
)
select lsn, table_name, op, record_id, commit_lsn, txn_id, committed_at, cleaned[1] as old_row, cleaned[2] as new_row
from masked
