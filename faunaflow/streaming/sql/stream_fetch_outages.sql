with pauses as (
    select *, fetched_at - lag(fetched_at) over (partition by kind order by fetched_at) as pause
    from api_responses where http_status is null or http_status >= 400
),
numbered as (
    select *, count(*) filter (pause > interval 120 seconds)
                  over (partition by kind order by fetched_at) as outage
    from pauses
)
select kind, min(fetched_at) as started_at, max(fetched_at) as ended_at,
       count(*) as failure_count, count(distinct url) as url_count
from numbered group by kind, outage
