-- The earliest generation that any load gave each creature.
select creature_id, min(generation_id) as debut from creatures where generation_id is not null
group by all
