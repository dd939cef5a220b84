select v.creature_id, v.generation_id, held.type_id
from ({{version_asof}}) v
left join (
    select creature_id, generation_id as tag, type_id from creature_past_types
    union all select creature_id, null, type_id from creature_types
) held on held.creature_id = v.creature_id and held.tag is not distinct from v.past_generation_id
