-- The distinct generations with their places in order.
select generation_id, row_number() over (order by generation_id) as step
from generations group by generation_id
