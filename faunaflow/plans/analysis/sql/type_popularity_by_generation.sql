with counts as (
    select generation_id, type_id, count(*) as creature_count
    from ({{distinct_holdings}}) group by all
)
select *,
       creature_count / (select count(*) from ({{earliest_debuts}}) where debut <= c.generation_id)
           as share,
       lead(creature_count) over ranking - creature_count as diff_to_next,
       lag(creature_count) over ranking - creature_count as diff_to_prev
from counts c
window ranking as (partition by generation_id order by creature_count, type_id)
