with answers as (
    from api_responses
    qualify row_number() over (
        partition by run_id, kind, url order by fetched_at desc, response_id desc
    ) = 1
)
select run_id, kind, url,
       case when http_status < 400 then 'ok' when http_status >= 400 then 'failed'
            else 'no_answer' end as outcome,
       http_status, strlen(body) as body_bytes
from ({{listed_urls}}) left join answers using (run_id, kind, url)
