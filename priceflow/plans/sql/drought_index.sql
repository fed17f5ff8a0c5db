with totals as (
    select
        station_id, ref_month, if(count(rain_mm) over three = 3, round(sum(rain_mm) over three, 3), null) as rain_3m_mm
    from station_month_climate
    window three as (partition by station_id order by ref_month rows 2 preceding)
),
histories as (
    select
        *,
        (count(rain_3m_mm) over earlier)::int as history_years,
        list(rain_3m_mm) filter (rain_3m_mm > 0) over earlier as wet
    from totals
    window earlier as (
        partition by station_id, month(ref_month) order by ref_month rows between unbounded preceding and 1 preceding
    )
),
fits as materialized (
    select
        *,
        ln(list_avg(wet)) - list_avg([ln(total) for total in wet]) as a,
        (1 + sqrt(1 + 4 * a / 3)) / (4 * a) as shape,
        rain_3m_mm / (list_avg(wet) / shape) as x,
        1 - len(wet) / history_years as dry_share
    from histories
    where rain_3m_mm is not null and history_years >= 10 and len(wet) >= 3 and list_unique(wet) > 1
),
-- The gamma distribution function as the sum of its power series.
probabilities as materialized (
    select station_id, ref_month, dry_share + (1 - dry_share) * if(x > 0, list_sum([
        exp((shape + n) * ln(x) - x - lgamma(shape + n + 1)) for n in range(
            (greatest(x - shape, 0) + 12 * sqrt(x) + 60)::bigint
        )
    ]), 0) as p
    from fits
),
-- The normal quantile by bisection of -3..3, with the distribution function as Marsaglia's series.
scores as (
    select station_id, ref_month, list_reduce(
        [0.0::double] || [3 / pow(2, n) for n in range(1, 45)],
        lambda z, step: z + step * sign(p - 0.5 - exp(-z * z / 2) / sqrt(2 * pi()) * list_sum([
            pow(z, 2 * k + 1) * exp(k * ln(2) + lgamma(k + 1) - lgamma(2 * k + 2)) for k in range(45)
        ]))
    ) as spi
    from probabilities
)
select station_id, ref_month, rain_3m_mm, history_years, spi
from histories
left join scores using (station_id, ref_month)
