with responses as (from api_responses),
sets as (
    select response_id, fetched_at, id, unnest([
        {field_name: 'name', members: [[name]]},
        {field_name: 'species', members: [[species]]},
        {field_name: 'types', members: [[t] for t in types]},
        {field_name: 'moves', members: [[m] for m in moves]},
        {field_name: 'stats', members: [[s.stat_name, s.stat_value::varchar] for s in stats]},
        {field_name: 'past_types',
         members: flatten([[[p.generation_name, t] for t in p.types] for p in past_types])}
    ], max_depth := 2)
    from (select * exclude (members) from ({{trimmed_documents}}))
    where kind = 'creature' and id is not null
),
successions as (
    select *, lag(response_id) over fetches as previous_response_id,
           lag(members) over fetches as former
    from sets window fetches as (partition by id, field_name order by fetched_at, response_id)
)
select response_id, field_name, id as creature_id, previous_response_id,
       (list_unique(members || former) - list_unique(former))::int as added_count,
       (list_unique(members || former) - list_unique(members))::int as removed_count
from successions
where previous_response_id is not null and added_count + removed_count > 0
