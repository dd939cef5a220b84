select c.creature_id, g.generation_id, (
    select min(p.generation_id) from creature_past_types p
    where p.creature_id = c.creature_id and p.generation_id >= g.generation_id
      and p.generation_id in (select generation_id from generations)
) as past_generation_id
from creatures c join generations g on g.generation_id >= c.generation_id
