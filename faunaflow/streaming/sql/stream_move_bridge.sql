select id as creature_id, lookup_id as move_id
from ({{staged_links}}) where target = 'creature_moves'
