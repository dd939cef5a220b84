with records as (from ({{landed_records}}) where id is not null),
members as ({{known_members}})
select kind as target, id, name, if(kind = 'creature', generation, null) as generation_id
from records
union all by name
from ({{resolved_facts}})
