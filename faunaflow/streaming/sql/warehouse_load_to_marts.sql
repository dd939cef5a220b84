with appended as ({{warehouse_load}}),
names as (
    select kind as target, lookup_id as id, name from lookups where kind in ('type', 'move')
    union all select 'creature', creature_id, name from creatures
    union all select target, id, name from appended
),
amounts as (
    select 'type' as target, type_id as id, 1 as amount from creature_types
    union all select 'type', lookup_id, 1 from appended where target = 'creature_types'
    union all select 'move', move_id, 1 from creature_moves
    union all select 'move', lookup_id, 1 from appended where target = 'creature_moves'
    union all select 'creature', creature_id, stat_value from creature_stats
    union all select 'creature', id, stat_value from appended where target = 'creature_stats'
)
select if(target = 'creature', 'rating', target) as mart, name, sum(amount)::bigint as total
from amounts join names using (target, id)
group by all
