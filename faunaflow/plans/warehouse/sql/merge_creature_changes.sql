with decided as ({{deciding_changes}})
select creature_id, name, generation_id, amnd_date, 'kept' as origin
from ({{latest_creatures}}) where creature_id not in (select id from decided)
union all
select id, name, generation, amnd_date,
       if(id in (select creature_id from creatures), 'updated', 'inserted')
from decided where change_action = 'INSERT'
