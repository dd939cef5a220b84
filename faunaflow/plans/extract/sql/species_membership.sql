with responses as (from api_responses),
records as ({{latest_documents}}),
listings as (
    select unnest(members) as species, id as generation_id, name as generation_name
    from records where kind = 'generation'
)
select *, (
    select count(*) from records r where kind = 'creature' and r.species = l.species
) as creature_count
from listings l where species is not null
