with responses as (from api_responses),
records as (
    from ({{trimmed_documents}}) where kind = 'creature' and id is not null
    qualify row_number() over (partition by id order by fetched_at desc, response_id desc) = 1
),
names as ({{smallest_names}}),
fetched as (
    select id as creature_id, 'names' as target, name, null::bigint as amount, null::varchar as era
    from records
    union select id, target, element_name, stat_value, generation_name from ({{record_facts}})
),
stored as (
    select creature_id, 'names' as target, name, null::bigint as amount, null::varchar as era
    from creatures
    union
    select creature_id, target, n.name, stat_value, g.name
    from ({{stored_links}}) l
    join names n on n.kind = l.kind and n.id = l.id
    left join names g on g.kind = 'generation' and g.id = l.generation_id
),
differences as (
    select creature_id, count_if(absent) as missing, count_if(not absent) as surplus
    from (
        select *, true as absent from (from fetched except from stored)
        union all select *, false from (from stored except from fetched)
    )
    where name is not null and (target != 'stats' or amount is not null)
      and (target != 'past_types' or era is not null)
    group by all
)
select creature_id,
       case when creature_id not in (select creature_id from creatures) then 'not_loaded'
            when creature_id not in (select id from records) then 'not_fetched'
            when missing is null then 'equal' else 'differs' end as status,
       if(both_sides, coalesce(missing, 0), null)::bigint as missing_count,
       if(both_sides, coalesce(surplus, 0), null)::bigint as surplus_count
from (
    select creature_id, count(*) = 2 as both_sides
    from (select distinct creature_id from creatures union all select id from records)
    group by all
)
left join differences using (creature_id)
