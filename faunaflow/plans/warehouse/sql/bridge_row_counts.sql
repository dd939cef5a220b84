select 'creature_types' as table_name, count(*) as row_count from creature_types
union all select 'creature_moves', count(*) from creature_moves
union all select 'creature_stats', count(*) from creature_stats
union all select 'creature_past_types', count(*) from creature_past_types
