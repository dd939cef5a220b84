-- One row per list element of the creatures among the records.
with subjects as (from records where kind = 'creature')
select *, 'types' as target, unnest(types) as element_name,
       null::bigint as stat_value, null::varchar as generation_name
from subjects
union all
select *, 'moves', unnest(moves), null, null from subjects
union all
select *, 'stats', unnest(stats).stat_name, unnest(stats).stat_value, null from subjects
union all
select * exclude (entry), 'past_types', unnest(entry.types), null, entry.generation_name
from (select *, unnest(past_types) as entry from subjects)
