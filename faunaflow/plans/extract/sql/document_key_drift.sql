with responses as (from api_responses),
objects as (
    select *, count(*) over (partition by kind) as kind_count
    from ({{parsed_responses}}) where json_type(doc) = 'OBJECT'
)
select kind, entry.key as key_name, count(*) as document_count,
       count(*) filter (entry.type = 'NULL') as null_count, count(*) / min(kind_count) as share,
       min(fetched_at) as first_seen_at, max(fetched_at) as last_seen_at
from objects, json_each(doc) entry
group by all
