with runs as (
    select *, step - row_number() over (partition by creature_id, type_id order by step) as run
    from ({{distinct_holdings}}) join ({{generation_steps}}) using (generation_id)
)
select creature_id, type_id, min(generation_id) as from_generation,
       max(generation_id) as to_generation,
       to_generation = (select max(generation_id) from generations) as is_latest
from runs group by creature_id, type_id, run
