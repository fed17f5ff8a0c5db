with scoped as (
    select
        unnest(['all', 'group', 'item', 'region']) as scope,
        unnest(['all', item_code[1], item_code, region_id::varchar]) as scope_key,
        model_name, miss
    from comparable_errors
),
scores as (
    select scope, scope_key, model_name, count(*) as row_count, avg(miss) as mae, sqrt(avg(miss * miss)) as rmse
    from scoped
    group by all
)
select *, 1 - mae / nullif(max(mae) filter (model_name = 'naive') over (partition by scope, scope_key), 0) as gain
from scores
