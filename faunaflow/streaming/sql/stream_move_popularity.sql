with records as ({{staged_inserts}}),
links as (select move_id from creature_moves union all select move_id from ({{stream_move_bridge}}))
select name as move_name, count(*) as creature_count,
       count(*) - lead(count(*)) over ranking as diff_to_next,
       count(*) - lag(count(*)) over ranking as diff_to_prev
from links join ({{known_members}}) on kind = 'move' and id = move_id
group by name
window ranking as (order by count(*) desc, name nulls last)
