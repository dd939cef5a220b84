-- How often the generations among the records list each species, and one that does.
select species, count(*) as listing_count, min(id) as generation_id,
       coalesce(string_agg(id, ',' order by id), '') as generation_ids
from (select id, unnest(members) as species from records where kind = 'generation')
where species is not null
group by species
