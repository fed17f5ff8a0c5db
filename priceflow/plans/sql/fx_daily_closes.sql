select market, quote_date, quoted_at, bid, ask, (ask - bid)::decimal(10, 4) as spread
from ingest_fx_bulletins
qualify row_number() over (
    partition by market, quote_date order by quoted_at desc, ingested_at desc, ask desc, bid desc
) = 1
