with records as (from ({{deciding_changes}}) where change_action = 'INSERT'),
versions as (
    select f.id, g.generation_id as tag, element_name as type_name
    from ({{record_facts}}) f left join generations g on g.name = f.generation_name
    where element_name is not null and (target = 'types' or g.generation_id is not null)
),
lives as (
    select r.id, g.generation_id,
           (select min(tag) from versions v where v.id = r.id and tag >= g.generation_id) as tag
    from records r join generations g on g.generation_id >= r.generation
)
select type_name, generation_id, count(distinct l.id) as creature_count
from lives l join versions v on v.id = l.id and v.tag is not distinct from l.tag
group by all
