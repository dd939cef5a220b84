with records as (from ({{staged_records}}) where change_action = 'INSERT'),
required(target, column_name) as (values
    ('types', 'creature_id'), ('types', 'type_name'),
    ('moves', 'creature_id'), ('moves', 'move_name'),
    ('stats', 'creature_id'), ('stats', 'stat_name'), ('stats', 'stat_value'),
    ('past_types', 'creature_id'), ('past_types', 'generation_name'), ('past_types', 'type_name')
)
select target, column_name, count(change_id) as row_count,
       count(change_id) filter (case column_name
           when 'creature_id' then id is null
           when 'stat_value' then stat_value is null
           when 'generation_name' then generation_name is null
           else element_name is null
       end) as null_count
from required left join ({{record_facts}}) using (target)
group by all
