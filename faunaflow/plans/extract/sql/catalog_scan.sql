select run_id, catalog_url,
       row_number() over (
           partition by run_id, catalog_url order by page_number, place
       ) as list_position,
       page_number, entry.url as document_url, first_count as declared_count
from (
    select *, unnest(results) as entry, generate_subscripts(results, 1) as place
    from ({{visited_pages}})
)
