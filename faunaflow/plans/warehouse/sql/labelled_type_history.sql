select creature_id, generation_id, name as type_name
from ({{type_history}}) join lookups on kind = 'type' and lookup_id = type_id
order by creature_id, generation_id desc, name nulls last
