-- The bridge rows that the creatures among the records give, with members(kind, id, name).
select 'creature_' || f.target as target, f.id, g.id as generation_id, m.id as lookup_id,
       f.stat_value
from ({{record_facts}}) f
join members m on m.name = f.element_name
 and m.kind = case f.target when 'moves' then 'move' when 'stats' then 'stat' else 'type' end
left join members g on g.kind = 'generation' and g.name = f.generation_name
where (f.target != 'stats' or f.stat_value is not null)
    and (f.target != 'past_types' or g.id is not null)
