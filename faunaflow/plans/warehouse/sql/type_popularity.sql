select name as type_name, count(*) as creature_count,
       lead(count(*)) over ranking - count(*) as diff_to_next,
       lag(count(*)) over ranking - count(*) as diff_to_prev
from creature_types join lookups on kind = 'type' and lookup_id = type_id
group by name
window ranking as (order by count(*), name nulls last)
