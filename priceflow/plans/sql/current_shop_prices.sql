with last_changes as (
    select *
    from change_fields
    where record_id is not null
    qualify row_number() over (partition by table_name, record_id order by lsn desc, op desc) = 1
),
live as (
    select table_name, record_id, new_row from last_changes where op != 'D' and new_row is not null
),
prices as (
    select
        try_cast(new_row['product_id'] as bigint) as priced_product,
        try_cast(new_row['applied_at'] as timestamptz) as applied_at,
        try_cast(new_row['new_price_cents'] as bigint) as cents
    from live
    where table_name = 'price_change' and applied_at is not null and cents is not null
    qualify row_number() over (partition by priced_product order by applied_at desc, record_id desc) = 1
)
select
    record_id as product_id,
    try_cast(new_row['shop_id'] as bigint) as shop_id,
    new_row['name'] as product_name,
    new_row['item_code'] as item_code,
    coalesce(cents, try_cast(new_row['initial_price_cents'] as bigint)) as price_cents,
    coalesce(applied_at, try_cast(new_row['created_at'] as timestamptz)) as valid_from,
    priced_product is null as is_initial
from live
left join prices on priced_product = record_id
where table_name = 'product'
