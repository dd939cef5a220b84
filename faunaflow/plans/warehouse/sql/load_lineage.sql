with loads as (
    select *, first(filename) over (
        partition by creature_id order by amnd_date, filename
    ) as first_file
    from creatures
)
select filename, count(*) as row_count, count(distinct creature_id) as creature_count,
       count(distinct creature_id) filter (first_file != filename) as reloaded_count,
       first(amnd_user order by amnd_date, amnd_user) as loaded_by,
       min(amnd_date) as first_loaded_at, max(amnd_date) as last_loaded_at
from loads group by filename
