-- The places where the objects in texts(text_id, kind, doc) fall short of paths(kind, path).
with recursive shape as (
    select kind, path,
           regexp_replace(path, '(\[\]|\.?\w+)$', '') as parent,
           regexp_extract(path, '(\[\]|\w+)$') as step
    from paths
),
places as (
    select text_id, kind, '' as path, doc as value from texts where json_type(doc) = 'OBJECT'
    union all
    select text_id, p.kind, s.path,
           unnest(if(step = '[]', json_extract(value, '$[*]'), [json_extract(value, '/' || step)]))
    from places p join shape s on s.kind = p.kind and s.parent = p.path
    where json_type(value) in ('OBJECT', 'ARRAY')
)
select text_id, path as key_path, if(value is null, 'absent', 'null') as problem
from places p
where value is null
   or json_type(value) = 'NULL'
       and exists (from shape s where s.kind = p.kind and s.parent = p.path)
union all
select text_id, '$', 'unreadable' from texts where json_type(doc) is distinct from 'OBJECT'
