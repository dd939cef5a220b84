-- The complete documents among the responses, with the keys of their raw records as columns.
select response_id, kind, fetched_at,
       (doc ->> '$.id')::bigint as id,
       doc ->> '$.name' as name,
       'unprocessed_' || coalesce(doc ->> '$.name', 'None') || '.json' as file_path,
       doc ->> '$.species.name' as species,
       doc ->> '$.creature_species[*].name' as members,
       doc ->> '$.types[*].type.name' as types,
       doc ->> '$.moves[*].move.name' as moves,
       [{stat_name: s ->> '$.stat.name', stat_value: (s ->> '$.base_stat')::bigint}
        for s in json_extract(doc, '$.stats[*]')] as stats,
       [{generation_name: p ->> '$.generation.name', types: p ->> '$.types[*].type.name'}
        for p in json_extract(doc, '$.past_types[*]')] as past_types
from ({{parsed_responses}})
where kind in ('creature', 'generation', 'type', 'move', 'stat')
  and response_id not in (select text_id from ({{document_problems}}))
