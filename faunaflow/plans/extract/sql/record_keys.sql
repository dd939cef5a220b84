-- A select list: the keys of the JSON column record, typed.
(record ->> '$.id')::bigint as id,
record ->> '$.name' as name,
try_cast(record ->> '$.generation' as bigint) as generation,
record ->> '$.types[*]' as types,
record ->> '$.moves[*]' as moves,
[{stat_name: s ->> '$.stat_name', stat_value: (s ->> '$.stat_value')::bigint}
 for s in json_extract(record, '$.stats[*]')] as stats,
[{generation_name: p ->> '$.generation_name', types: p ->> '$.types[*]'}
 for p in json_extract(record, '$.past_types[*]')] as past_types
