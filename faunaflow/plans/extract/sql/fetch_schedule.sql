with numbered as (
    select *, row_number() over (partition by run_id, kind order by url) - 1 as place,
           (count(*) over (partition by run_id, kind) + 1) // 2 as lane_size
    from ({{listed_urls}})
)
select run_id, kind, url, (place // lane_size + 1)::int as lane,
       place % lane_size // 5 + 1 as batch_number, (place % lane_size % 5 + 1)::int as position
from numbered
