-- The records of the batch files in the landing folder.
with contents as (
    select file_path, kind, try_cast(file_text as json) as content
    from landing_files
    where kind in ('creature', 'generation', 'type', 'move', 'stat')
      and starts_with(split_part(file_path, '/', -1), 'processed_' || kind)
      and ends_with(file_path, '.json')
),
lists as (
    select *, if(json_type(content) = 'ARRAY', json_extract(content, '$[*]'), [content]) as elements
    from contents where content is not null
)
select *, {{record_keys}}
from (
    select file_path, kind, generate_subscripts(elements, 1) as position, unnest(elements) as record
    from lists
)
