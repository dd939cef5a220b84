with responses as (from api_responses)
select doc ->> '$.name' as name, (doc ->> '$.id')::bigint as ability_id,
       (doc ->> '$.is_passive')::boolean as is_passive,
       doc ->> '$.generation.name' as generation_name,
       len(json_extract(doc, '$.effects[*]'))::int as effect_count,
       [e ->> '$.text' for e in json_extract(doc, '$.effects[*]')
        if (e ->> '$.language.name') = 'common'][1] as effect_text
from ({{parsed_responses}})
where kind = 'ability' and name is not null
qualify row_number() over (partition by name order by fetched_at desc, response_id desc) = 1
