select id as creature_id, change_id, name,
       list_count([s.stat_value for s in stats])::int as stat_count,
       list_sum([s.stat_value for s in stats])::bigint as stat_rating
from ({{deciding_changes}}) where change_action = 'INSERT'
