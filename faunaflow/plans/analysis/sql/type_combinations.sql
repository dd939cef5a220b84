with sets as (
    select creature_id, string_agg(type_id, ',' order by type_id) as type_ids
    from (select distinct * from creature_types) group by all
)
select type_ids, count(*) as creature_count, count(*) / (select count(*) from sets) as share,
       avg(stat_rating) as mean_rating
from sets left join ({{stat_ratings}}) using (creature_id)
group by type_ids
