with visited as ({{visited_pages}}),
crawls as (select run_id, catalog_url, count(*) as pages from ({{crawl_pages}}) group by all),
last_pages as (
    from visited
    qualify row_number() over (partition by run_id, catalog_url order by page_number desc) = 1
),
entries as (select run_id, catalog_url, unnest(results).url as url from visited),
listings as (
    select run_id, catalog_url, count(*) as listed, count(distinct e.url) as urls,
           count(distinct f.url) as fetched
    from entries e
    left join (select distinct run_id, url from api_responses where http_status < 400) f
      using (run_id, url)
    group by all
)
select run_id, catalog_url,
       case when page_number is null then 'no_start' when next_url is null then 'complete'
            when list_contains(trail, next_url) then 'loop' else 'broken' end as ending,
       coalesce(page_number, 0) as pages_reached, pages - pages_reached as pages_unreached,
       first_count as declared_count, coalesce(listed, 0) as listed_count,
       coalesce(urls, 0) as url_count, coalesce(fetched, 0) as fetched_count,
       coalesce(ending = 'complete' and first_count = listed_count and listed_count = url_count
                and url_count = fetched_count, false) as is_consistent
from crawls
left join last_pages using (run_id, catalog_url)
left join listings using (run_id, catalog_url)
