select time_bucket(interval 2 minutes, amnd_date) as window_start, kind, count(*) as change_count,
       count(*) filter (change_action = 'INSERT') as insert_count,
       count(*) filter (change_action = 'DELETE') as delete_count,
       count(distinct filename) as file_count
from staged_changes group by all
