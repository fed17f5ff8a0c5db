select
    response_id,
    case
        when not is_readable or asked_keys is null or expected_count is null then 'malformed'
        when record_count = 0 then 'unpublished'
        when not in_month then 'wrong_month'
        when is_whole and regions = len(asked_keys) and abs(categories - expected_count) <= 0.05 * expected_count
            then 'accepted'
        else 'wrong_shape'
    end as verdict,
    if(verdict = 'malformed', null, record_count) as record_count
from price_response_shapes
