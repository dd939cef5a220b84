-- The pages that a walk along the links visits, with the trail that led to each.
with recursive stored as ({{crawl_pages}}),
walk as (
    select *, [url] as trail, declared_count as first_count from stored where url = catalog_url
    union all
    select s.*, list_append(w.trail, s.url), w.first_count
    from walk w join stored s
      on s.run_id = w.run_id and s.catalog_url = w.catalog_url and s.url = w.next_url
    where not list_contains(w.trail, s.url)
)
select *, len(trail) as page_number from walk
