-- Every response, with its body as JSON where it is JSON.
select *, case when json_valid(body) then body::json end as doc
from source_responses
