with past as (
    select creature_id, generation_id, list(distinct type_id order by type_id) as held
    from creature_past_types group by all
)
select creature_id, generation_id,
       case when generation_id not in (select generation_id from generations)
                then 'unknown_generation'
            when debut is null then 'no_debut'
            when generation_id < debut then 'before_debut'
            when held = coalesce(
                (select arg_min(n.held, n.generation_id)
                 from past n semi join generations using (generation_id)
                 where n.creature_id = p.creature_id and n.generation_id > p.generation_id),
                (select list(distinct type_id order by type_id)
                 from creature_types t where t.creature_id = p.creature_id)
            ) then 'no_change' end as reason
from past p left join ({{earliest_debuts}}) using (creature_id)
except
select creature_id, generation_id, null from past
