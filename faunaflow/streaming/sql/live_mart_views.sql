-- Every row has the first reading that sees it as `since`.
with records as (
    select *, if(arrived_at < timestamp '2025-03-01', 1, 2) as since
    from ({{landed_records}}) join landing_files using (file_path, kind) where id is not null
),
members as (
    select kind, lookup_id as id, name, null::bigint as debut, 0 as since
    from lookups where kind = 'type'
    union all select 'generation', generation_id, name, null, 0 from generations
    union all select 'creature', creature_id, name, generation_id, 0 from creatures
    union all select kind, id, name, generation, since from records
),
links as (
    select creature_id, generation_id as tag, type_id, 0 as since from creature_past_types
    union all select creature_id, null, type_id, 0 from creature_types
    union all
    select f.id, g.id, t.id, greatest(f.since, t.since, g.since)
    from ({{record_facts}}) f
    join members t on t.kind = 'type' and t.name = f.element_name
    left join members g on g.kind = 'generation' and g.name = f.generation_name
    where f.target = 'types' or g.id is not null
),
readings as (select unnest([0, 1, 2]) as reading),
seen as (from members join readings on since <= reading),
held as (from links join readings on since <= reading),
pairs as (
    select c.reading, c.id as creature_id, g.id as generation_id, (
        select min(tag)
        from held h join seen e on e.kind = 'generation' and e.id = tag and e.reading = h.reading
        where h.reading = c.reading and h.creature_id = c.id and tag >= g.id
    ) as tag
    from seen c join seen g on g.reading = c.reading and g.id >= c.debut
    where c.kind = 'creature' and g.kind = 'generation'
)
select p.reading, t.name as type_name, p.generation_id, count(*) as creature_count
from pairs p
join held h on h.reading = p.reading and h.creature_id = p.creature_id
 and h.tag is not distinct from p.tag
join seen t on t.reading = p.reading and t.kind = 'type' and t.id = h.type_id
group by all
