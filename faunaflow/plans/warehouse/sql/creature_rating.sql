select name as creature_name, sum(stat_value)::bigint as stat_rating
from creature_stats join creatures using (creature_id)
group by name
order by stat_rating desc, name nulls last
