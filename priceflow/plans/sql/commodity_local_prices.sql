with wanted as (
    select symbol, quote_unit, quote_date as fx_date, ask as close_ask
    from fx_daily_closes, (select distinct symbol, quote_unit from ingest_commodity_quotes)
    where market = 'HOME'
),
priced as (select symbol, quote_date as price_date, price from ingest_commodity_quotes where price is not null)
select wanted.symbol, fx_date, close_ask, price_date, price, quote_unit,
    price::double * close_ask::double as local_price
from wanted
asof left join priced on wanted.symbol = priced.symbol and fx_date >= price_date
