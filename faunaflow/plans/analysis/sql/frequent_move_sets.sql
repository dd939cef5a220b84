with recursive known as (select distinct * from creature_moves),
population as (select count(distinct creature_id) as creatures from known),
occurrences as (
    select distinct creature_id, []::bigint[] as moves from known
    union all
    select creature_id, list_append(moves, move_id)
    from occurrences join known using (creature_id)
    where moves = [] or move_id > moves[-1]
    qualify count(*) over (
        partition by moves, move_id
    ) >= (select greatest(50, creatures / 200) from population)
)
select array_to_string(moves, ',') as move_ids, len(moves)::int as set_size,
       count(*) as creature_count, count(*) / (from population) as support
from occurrences where moves != []
group by moves
