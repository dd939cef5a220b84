select creature_id,
       unnest(['type_popularity', 'move_popularity', 'creature_rating', 'type_generation_matrix'])
           as mart
from creatures
except
select creature_id, 'type_popularity'
from creature_types join lookups on kind = 'type' and lookup_id = type_id
except
select creature_id, 'move_popularity'
from creature_moves join lookups on kind = 'move' and lookup_id = move_id
except
select creature_id, 'creature_rating' from creature_stats
except
select creature_id, 'type_generation_matrix' from ({{labelled_type_history}})
where generation_id between 1 and 8
