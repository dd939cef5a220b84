with members as (
    select 'generations' as table_name, generation_id as id, name from generations
    union all select 'creatures', creature_id, name from creatures
    union all select 'lookups.' || kind, lookup_id, name from lookups
    where kind in ('type', 'move', 'stat')
),
keys as (
    select table_name, 'id' as key_name, id::varchar as key_value from members
    union all select table_name, 'name', name from members where name is not null
    union all select 'creature_types', 'link', concat_ws(',', creature_id, type_id)
    from creature_types
    union all select 'creature_moves', 'link', concat_ws(',', creature_id, move_id)
    from creature_moves
    union all select 'creature_stats', 'link', concat_ws(',', creature_id, stat_id)
    from creature_stats
    union all select 'creature_past_types', 'link',
        concat_ws(',', creature_id, generation_id, type_id)
    from creature_past_types
)
select *, count(*) as row_count from keys group by all having count(*) > 1
