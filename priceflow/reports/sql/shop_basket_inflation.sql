with shops as (
    select shop_id, ref_month, count(*) as product_count, sum(revenue_cents)::bigint as revenue_cents,
        weighted_avg(inflation_pct, if(revenue_cents > 0, revenue_cents, null)) as inflation_pct,
        weighted_avg(min_repricing_pct, if(revenue_cents > 0, revenue_cents, null)) as min_repricing_pct
    from shop_repricing
    where shop_id is not null
    group by shop_id, ref_month
),
interest as (
    select ref_month, 100 * (product(1 + month_pct / 100) over three - 1) as interest_3m_pct
    from policy_rate_monthly
    where market = 'HOME'
    window three as (order by ref_month range interval 2 month preceding)
    qualify count(month_pct) over three = 3
)
select
    shops.*,
    if(count(inflation_pct) over recent = 3, 100 * (product(1 + inflation_pct / 100) over recent - 1), null)
        as inflation_3m_pct,
    if(count(inflation_pct) over yearly = 12, 100 * (product(1 + inflation_pct / 100) over yearly - 1), null)
        as inflation_12m_pct,
    interest_3m_pct,
    100 * ((1 + interest_3m_pct / 100) / nullif(1 + inflation_3m_pct / 100, 0) - 1) as real_interest_3m_pct
from shops
left join interest using (ref_month)
window recent as (partition by shop_id order by ref_month range interval 2 month preceding),
    yearly as (partition by shop_id order by ref_month range interval 11 month preceding)
