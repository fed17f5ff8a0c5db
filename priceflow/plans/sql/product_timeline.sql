with inserted as (
    select *
    from change_fields
    where op in ('r', 'I') and record_id is not null
    qualify row_number() over (partition by table_name, record_id order by lsn, op) = 1
),
happenings as (
    select
        record_id as product_id, try_cast(new_row['created_at'] as timestamptz) as effective_at,
        lsn, 'create' as event_type, record_id,
        new_row['shop_id'] as shop, new_row['name'] as name, new_row['item_code'] as item,
        new_row['initial_price_cents'] as price, new_row['initial_cost_cents'] as cost
    from inserted
    where table_name = 'product'
    union all
    select
        record_id, committed_at, lsn, 'edit', record_id, new_row['shop_id'], new_row['name'], new_row['item_code'],
        null, null
    from change_fields
    where table_name = 'product' and op = 'U'
    union all
    select record_id, committed_at, lsn, 'delete', record_id, null, null, null, null, null
    from change_fields
    where table_name = 'product' and op = 'D'
    union all
    select
        try_cast(new_row['product_id'] as bigint), try_cast(new_row['applied_at'] as timestamptz),
        lsn, split_part(table_name, '_', 1), record_id, null, null, null,
        if(table_name = 'price_change', new_row['new_price_cents'], null),
        if(table_name = 'cost_change', new_row['new_cost_cents'], null)
    from inserted
    where table_name in ('price_change', 'cost_change')
)
select
    product_id, effective_at, lsn, event_type,
    last_value(try_cast(shop as bigint) ignore nulls) over so_far as shop_id,
    last_value(name ignore nulls) over so_far as product_name,
    last_value(item ignore nulls) over so_far as item_code,
    last_value(try_cast(price as bigint) ignore nulls) over so_far as price_cents,
    last_value(try_cast(cost as bigint) ignore nulls) over so_far as cost_cents,
    bool_or(event_type = 'delete') over so_far as is_deleted
from happenings
where product_id is not null and effective_at is not null
window so_far as (partition by product_id order by effective_at, lsn, event_type, record_id)
qualify effective_at is distinct from lead(effective_at) over so_far
