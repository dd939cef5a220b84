-- The records, less the creatures whose species is not listed exactly once.
select r.*, o.generation_id
from records r left join ({{species_owners}}) o on r.kind = 'creature' and r.species = o.species
where r.kind != 'creature' or o.listing_count = 1
