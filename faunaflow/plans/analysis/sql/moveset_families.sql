with sets as ({{move_sets}}),
large as (from sets where len(moves) >= 8),
variants as (
    select creature_id, moves from large
    union all
    select creature_id, [m for m in moves if m != dropped]
    from (select *, unnest(moves) as dropped from large)
),
links as (select v.creature_id as a, l.creature_id as b from variants v join large l using (moves))
select creature_id, len(moves)::int as move_count, coalesce(component, creature_id) as family_id,
       count(*) over (partition by family_id) as family_size
from sets left join ({{smallest_reachable}}) on node = creature_id
