with links as (
    select 'type' as kind, type_id as lookup_id, creature_id from creature_types
    union all select 'move', move_id, creature_id from creature_moves
)
select kind, name, count(*) as mart_count, count(distinct creature_id) as creature_count,
       mart_count / creature_count - 1 as inflation
from links join lookups using (kind, lookup_id)
group by kind, name
having mart_count > creature_count
