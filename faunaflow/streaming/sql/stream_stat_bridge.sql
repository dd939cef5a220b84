select id as creature_id, lookup_id as stat_id, stat_value
from ({{staged_links}}) where target = 'creature_stats'
