select catalog_url, fetched_at::date as check_date,
       first(declared_count order by fetched_at desc, page_id desc) as declared_count,
       count(*) as snapshot_count
from catalog_pages where url = catalog_url
group by 1, 2
