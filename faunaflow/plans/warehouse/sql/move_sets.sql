-- Each creature's distinct moves, ascending.
select creature_id, list(distinct move_id order by move_id) as moves
from creature_moves group by all
