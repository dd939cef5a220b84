with links as (select distinct * from creature_types join creature_moves using (creature_id)),
of_type as (select type_id, count(distinct creature_id) as type_count from links group by all),
of_move as (select move_id, count(distinct creature_id) as move_count from links group by all),
counts as (select type_id, move_id, count(*) as creature_count from links group by all)
select type_id, move_id, creature_count, creature_count / type_count as share_of_type,
       share_of_type / (move_count / (select count(distinct creature_id) from links)) as lift,
       row_number() over (
           partition by type_id order by creature_count desc, move_id
       )::int as position
from counts join of_type using (type_id) join of_move using (move_id)
