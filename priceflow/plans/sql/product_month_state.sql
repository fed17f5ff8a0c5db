with lives as (
    select
        product_id,
        date_trunc('month', min(effective_at) filter (not is_deleted) at time zone 'America/Sao_Paulo') as first_month,
        date_trunc('month', min(effective_at) filter (is_deleted) at time zone 'America/Sao_Paulo') as last_month
    from product_timeline
    group by product_id
),
months as (
    select
        product_id,
        unnest(
            generate_series(first_month, coalesce(last_month, date '2026-11-01'), interval 1 month)
        )::date as ref_month
    from lives
),
month_ends as (
    select *, (ref_month + interval 1 month) at time zone 'America/Sao_Paulo' as ends_at from months
),
shops as (
    select record_id, try_cast(new_row['region_id'] as bigint) as region_id, new_row['tax_hash'] as tax_hash
    from change_fields
    where table_name = 'shop' and op in ('r', 'I', 'U')
    qualify row_number() over (partition by record_id order by lsn desc) = 1
),
sales as (
    select
        try_cast(new_row['product_id'] as bigint) as sold_product,
        try_cast(new_row['ref_month'] as date) as sold_month,
        try_cast(new_row['quantity'] as decimal(14, 3)) as quantity,
        try_cast(new_row['revenue_cents'] as bigint) as revenue_cents
    from change_fields
    where table_name = 'monthly_sale' and op in ('r', 'I')
    qualify row_number() over (
        partition by sold_product, sold_month
        order by try_cast(new_row['registered_at'] as timestamptz) desc nulls last, lsn desc, record_id desc
    ) = 1
)
select
    m.product_id, ref_month, version_id, state.shop_id, region_id, tax_hash,
    state.item_code, state.price_cents, state.cost_cents, quantity, revenue_cents,
    100 * (state.price_cents - state.cost_cents) / nullif(state.price_cents, 0) as margin_pct,
    100 * (
        state.price_cents / nullif(lag(state.price_cents) over (partition by m.product_id order by ref_month), 0) - 1
    )
        as price_change_pct
from month_ends m
asof left join product_timeline state on state.product_id = m.product_id and effective_at < ends_at
asof left join product_price_history history on history.product_id = m.product_id and valid_from < ends_at
left join shops on shops.record_id = state.shop_id
left join sales on sold_product = m.product_id and sold_month = ref_month
