with crawls as (
    select catalog_url, run_id, min(fetched_at) as started_at,
           list_distinct(flatten(list([entry.url for entry in coalesce(results, [])]))) as urls
    from catalog_pages where run_id is not null group by all
),
successions as (
    select *, lag(run_id) over crawl_order as previous_run_id,
           lag(urls) over crawl_order as old_urls
    from crawls window crawl_order as (partition by catalog_url order by started_at, run_id)
)
select catalog_url, run_id, document_url,
       if(list_contains(urls, document_url), 'added', 'removed') as listing_change, previous_run_id
from (select *, unnest(urls || old_urls) as document_url from successions)
where list_contains(urls, document_url) != list_contains(old_urls, document_url)
