-- The latest fetch of each page of each crawl.
from catalog_pages where run_id is not null
qualify row_number() over (
    partition by run_id, catalog_url, url order by fetched_at desc, page_id desc
) = 1
