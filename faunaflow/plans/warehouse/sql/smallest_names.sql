-- One row for each id of a generation or lookup, with its smallest name.
select kind, lookup_id as id, min(name) as name
from lookups where kind in ('type', 'move', 'stat') group by all
union all select 'generation', generation_id, min(name) from generations group by generation_id
