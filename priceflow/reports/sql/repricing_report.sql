with item_names as (
    select category_code, category_name
    from basket_dimension
    where index_name = 'broad'
    qualify row_number() over (partition by category_code order by valid_from desc, version_id desc) = 1
)
select
    product_id, state.shop_id, product_name, state.item_code,
    category_name as item_name,
    ref_month, state.price_cents, price_change_12m_pct, inflation_12m_pct, inflation_origin, inflation_month,
    gap_pct, min_repricing_pct
from repricing_fact
join product_month_state state using (product_id, ref_month)
left join product_price_history using (product_id, version_id)
left join item_names on category_code = state.item_code
qualify ref_month = max(ref_month) over (partition by product_id)
order by min_repricing_pct desc, product_name nulls last, product_id
