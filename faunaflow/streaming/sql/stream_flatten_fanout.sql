with records as (from ({{staged_records}}) where change_action = 'INSERT')
select target, change_id, id as creature_id, element_name, stat_value, generation_name
from ({{record_facts}})
