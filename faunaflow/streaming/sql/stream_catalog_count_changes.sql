select page_id, catalog_url, fetched_at, declared_count,
       lag(declared_count) over (
           partition by catalog_url order by fetched_at, page_id
       ) as previous_count
from catalog_pages
where url = catalog_url and declared_count is not null
qualify declared_count != previous_count
