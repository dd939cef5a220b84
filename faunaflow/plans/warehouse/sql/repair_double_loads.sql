with keys as (
    select 'creatures' as table_name, count(*) as copies,
           count(distinct (name, generation_id)) as forms
    from creatures group by creature_id
    union all select 'creature_types', count(*), 1 from creature_types group by creature_id, type_id
    union all select 'creature_moves', count(*), 1 from creature_moves group by creature_id, move_id
    union all select 'creature_stats', count(*), count(distinct stat_value)
    from creature_stats group by creature_id, stat_id
    union all select 'creature_past_types', count(*), 1
    from creature_past_types group by creature_id, generation_id, type_id
)
select table_name, coalesce(sum(copies), 0)::bigint as rows_before, count(copies) as rows_after,
       count(*) filter (copies > 1) as repeated_keys,
       count(*) filter (forms > 1) as conflicting_keys
from unnest([
    'creatures', 'creature_types', 'creature_moves', 'creature_stats', 'creature_past_types'
]) repaired(table_name)
left join keys using (table_name)
group by table_name
