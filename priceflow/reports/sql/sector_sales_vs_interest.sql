with sold as (
    select product_id, region_id, left(item_code, 1) as group_code, ref_month, revenue_cents as cents
    from product_month_state
    where revenue_cents is not null and region_id is not null and item_code is not null
),
sectors as (
    select sold.region_id, sold.group_code, sold.ref_month, count(*) as product_count,
        sum(sold.cents)::bigint as revenue_cents,
        100 * (sum(sold.cents) filter (earlier.cents is not null) / nullif(sum(earlier.cents), 0) - 1)
            as sales_change_pct
    from sold
    left join sold as earlier
        on earlier.product_id = sold.product_id and earlier.ref_month = sold.ref_month - interval 3 month
    group by all
),
compounded as (
    select category_code, region_id as measured_in, ref_month as last_month,
        100 * (product(1 + change_pct / 100) over three - 1) as inflation_3m_pct
    from inflation_monthly
    where index_name = 'broad'
    window three as (partition by category_code, region_id order by ref_month range interval 2 month preceding)
    qualify count(change_pct) over three = 3
),
rates as (select ref_month as rate_month, end_annual_pct from policy_rate_monthly where market = 'HOME')
select
    sectors.*, inflation_3m_pct,
    case when measured_in = region_id then 'local' when measured_in = 1 then 'national' end as inflation_origin,
    100 * ((1 + sales_change_pct / 100) / nullif(1 + inflation_3m_pct / 100, 0) - 1) as real_sales_change_pct,
    rates.end_annual_pct - earlier.end_annual_pct as rate_change_points
from sectors
left join compounded on category_code = group_code and last_month = ref_month and measured_in in (region_id, 1)
left join rates on rates.rate_month = ref_month
left join rates as earlier on earlier.rate_month = ref_month - interval 3 month
qualify row_number() over (partition by region_id, group_code, ref_month order by measured_in = region_id desc) = 1
