select response_id, run_id, url, http_status,
       case when http_status >= 500 then 'server_error' when http_status >= 400 then 'client_error'
            else 'no_answer' end as reason,
       exists (
           from api_responses s
           where s.run_id = f.run_id and s.url = f.url and s.http_status < 400
             and (s.fetched_at, s.response_id) > (f.fetched_at, f.response_id)
       ) as recovered
from api_responses f
where http_status is null or http_status >= 400
