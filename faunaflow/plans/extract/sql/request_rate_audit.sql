with rates as (
    select *, count(*) over (
        partition by run_id, kind order by epoch_us(fetched_at)
        range between current row and 999999 following
    ) as rate
    from api_responses
)
select run_id, kind, count(*) as request_count,
       count(*) filter (http_status is null or http_status >= 400) as failed_count,
       max(rate) as peak_per_second, max(rate) > 10 as over_limit
from rates group by all
