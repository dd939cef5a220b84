with responses as (from api_responses),
attempts as (
    select kind, url, count(*) as attempt_count,
           bool_or(response_id in (select response_id from ({{trimmed_documents}}))) as succeeded,
           first(
               case when http_status is null then 'no_answer'
                    when http_status >= 500 then 'server_error'
                    when http_status >= 400 then 'client_error'
                    when json_type(try_cast(body as json)) = 'OBJECT' then 'incomplete'
                    else 'unreadable' end
               order by fetched_at desc, response_id desc
           ) as reason
    from responses group by all
)
select kind, url, count(*) as listing_runs, coalesce(attempt_count, 0) as attempt_count,
       coalesce(reason, 'never_requested') as reason
from ({{listed_urls}}) left join attempts using (kind, url)
where kind in ('creature', 'generation', 'type', 'move', 'stat') and succeeded is not true
group by all
