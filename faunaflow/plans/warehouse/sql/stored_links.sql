-- The rows of all four bridges in one shape.
select 'types' as target, creature_id, 'type' as kind, type_id as id,
       null::bigint as stat_value, null::bigint as generation_id
from creature_types
union all select 'moves', creature_id, 'move', move_id, null, null from creature_moves
union all select 'stats', creature_id, 'stat', stat_id, stat_value, null from creature_stats
union all
select 'past_types', creature_id, 'type', type_id, null, generation_id from creature_past_types
