with members as (
    select 'creature_id' as column_name, creature_id as id from creatures
    union all select 'generation_id', generation_id from generations
    union all select kind || '_id', lookup_id from lookups where kind in ('type', 'move', 'stat')
),
links as (
    select 'creature_types' as table_name, * from creature_types
    union all by name select 'creature_moves' as table_name, * from creature_moves
    union all by name select 'creature_stats' as table_name, creature_id, stat_id
    from creature_stats
    union all by name select 'creature_past_types' as table_name, * from creature_past_types
)
select table_name, column_name, id as missing_id, count(*) as row_count
from (unpivot links on columns(* exclude table_name) into name column_name value id)
anti join members using (column_name, id)
group by all
