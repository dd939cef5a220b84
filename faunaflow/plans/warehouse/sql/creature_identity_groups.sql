with links as (
    select x.creature_id as a, y.creature_id as b from creatures x join creatures y using (name)
),
members as (
    select creature_id, name, coalesce(component, creature_id) as group_id
    from creatures left join ({{smallest_reachable}}) on node = creature_id
)
select distinct creature_id, group_id,
       count(distinct creature_id) over (partition by group_id) as group_size,
       count(distinct name) over (partition by group_id) as name_count
from members
