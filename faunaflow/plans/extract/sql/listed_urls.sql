-- The distinct requests that any page of an extraction run lists.
select distinct run_id, kind, entry.url
from (select run_id, kind, unnest(results) as entry from catalog_pages)
where run_id is not null and entry.url is not null
