select fact.*, state.shop_id, state.region_id, state.item_code, state.cost_cents, state.version_id,
       state.quantity, state.revenue_cents
from repricing_fact as fact
join product_month_state as state using (product_id, ref_month)
