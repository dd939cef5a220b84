with records as ({{staged_inserts}}),
mentions as (
    select id, amnd_date, element_name as name,
           case target when 'moves' then 'move' when 'stats' then 'stat' else 'type' end as kind
    from ({{record_facts}})
    union all
    select id, amnd_date, unnest(past_types).generation_name, 'generation'
    from records where kind = 'creature'
),
stored as (
    select kind, name from lookups where kind != 'generation'
    union all select 'generation', name from generations
),
arrivals as (select kind, name, min(amnd_date) as resolved_at from records group by all)
select kind, name, count(*) as waiting_count, count(distinct id) as creature_count,
       min(amnd_date) as first_mentioned_at, resolved_at
from mentions anti join stored using (kind, name) left join arrivals using (kind, name)
where name is not null and (resolved_at is null or resolved_at > amnd_date)
group by all
