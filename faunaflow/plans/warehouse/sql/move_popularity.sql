select name as move_name, count(*) as creature_count,
       count(*) - lead(count(*)) over ranking as diff_to_next,
       count(*) - lag(count(*)) over ranking as diff_to_prev
from creature_moves join lookups on kind = 'move' and lookup_id = move_id
group by name
window ranking as (order by count(*) desc, name nulls last)
