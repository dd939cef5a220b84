with steps as ({{generation_steps}}),
held as (
    select creature_id, type_id, step from ({{distinct_holdings}}) join steps using (generation_id)
),
first_steps as (
    select creature_id, min(step) as first_step
    from ({{earliest_debuts}}) join steps on generation_id >= debut group by all
)
select generation_id, type_id,
       count(*) filter (holds and step = first_step) as debut_count,
       count(*) filter (holds and held_before) as kept_count,
       count(*) filter (holds and held_before is null and step != first_step) as gained_count,
       count(*) filter (holds is null) as lost_count
from (select *, true as holds from held)
full join (select creature_id, type_id, step + 1 as step, true as held_before from held)
  using (creature_id, type_id, step)
join steps using (step) join first_steps using (creature_id)
group by all
