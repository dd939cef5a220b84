with names as (
    select kind, lookup_id as id, min(name) as name from lookups where name is not null group by all
),
periods as (
    select generation_id, min(name) as generation_name from generations where name is not null
    group by all
),
types as (
    select creature_id, list(name order by id) as types
    from (select distinct * from creature_types) join names on kind = 'type' and id = type_id
    group by all
),
moves as (
    select creature_id, list(name order by id) as moves
    from (select distinct * from creature_moves) join names on kind = 'move' and id = move_id
    group by all
),
stats as (
    select creature_id, list({stat_name: name, stat_value: stat_value} order by id) as stats
    from ({{stat_values}}) join names on kind = 'stat' and id = stat_id
    group by all
),
versions as (
    select creature_id, generation_id, list(name order by id) as held
    from (select distinct * from creature_past_types) join names on kind = 'type' and id = type_id
    group by all
),
past as (
    select creature_id,
           list(struct_pack(generation_name, types := held) order by generation_id) as past_types
    from versions join periods using (generation_id)
    group by all
)
select creature_id,
       'processed_creature_part_' || ((row_number() over (order by creature_id) - 1) // 100 + 1)
           || '.json' as file_name,
       to_json({
           id: creature_id, name: name, types: coalesce(types.types, []),
           moves: coalesce(moves.moves, []), stats: coalesce(stats.stats, []),
           generation: generation_id, past_types: coalesce(past_types, [])
       })::varchar as record
from ({{latest_creatures}})
left join types using (creature_id) left join moves using (creature_id)
left join stats using (creature_id) left join past using (creature_id)
