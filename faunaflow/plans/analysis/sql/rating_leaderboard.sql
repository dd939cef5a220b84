select *, row_number() over ranking as position,
       rank() over (order by stat_rating desc) as rating_rank,
       stat_rating - lead(stat_rating) over ranking as diff_to_next,
       stat_rating - lag(stat_rating) over ranking as diff_to_prev
from ({{stat_ratings}})
window ranking as (order by stat_rating desc, creature_id)
