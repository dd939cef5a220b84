with memberships as (
    select type_id, debut as debut_generation, stat_rating
    from ({{stat_ratings}}) join ({{earliest_debuts}}) using (creature_id)
    join creature_types using (creature_id)
    group by creature_id, stat_rating, cube (type_id, debut)
)
select type_id, debut_generation, count(*) as creature_count,
       min(stat_rating) as min_rating, max(stat_rating) as max_rating,
       avg(stat_rating) as mean_rating, median(stat_rating) as median_rating
from memberships group by all
