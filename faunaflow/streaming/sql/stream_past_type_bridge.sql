select id as creature_id, generation_id, lookup_id as type_id
from ({{staged_links}}) where target = 'creature_past_types'
