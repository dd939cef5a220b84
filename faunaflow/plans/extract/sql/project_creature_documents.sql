with responses as (from api_responses)
select response_id, id as creature_id, name, species,
       array_to_string([coalesce(t, 'null') for t in types], ',') as types,
       array_to_string([coalesce(m, 'null') for m in moves], ',') as moves,
       array_to_string([
           coalesce(s.stat_name, 'null') || '=' || coalesce(s.stat_value::varchar, 'null')
           for s in stats
       ], ',') as stats,
       array_to_string([
           coalesce(p.generation_name, 'null') || ':'
               || array_to_string([coalesce(t, 'null') for t in p.types], '+')
           for p in past_types
       ], ',') as past_types
from ({{trimmed_documents}}) where kind = 'creature'
