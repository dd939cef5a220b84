-- Each creature's last loaded row.
from creatures
qualify row_number() over (
    partition by creature_id
    order by amnd_date desc, name desc nulls last, generation_id desc nulls last
) = 1
