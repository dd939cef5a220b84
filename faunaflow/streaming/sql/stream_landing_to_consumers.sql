with changes as (
    select *, kind = 'creature' as is_creature,
           is_creature and id is not null and row_number() over (
               partition by kind, id order by arrived_at desc, file_path desc, position desc
           ) = 1 as is_current
    from ({{landed_records}}) join landing_files using (file_path, kind)
)
select file_path as filename, kind, count(*) as change_count, count(id) as dimension_rows,
       coalesce(sum(len(types)) filter (is_creature), 0)::bigint as type_rows,
       coalesce(sum(len(moves)) filter (is_creature), 0)::bigint as move_rows,
       coalesce(sum(len(stats)) filter (is_creature), 0)::bigint as stat_rows,
       coalesce(sum(list_sum([len(p.types) for p in past_types])) filter (is_creature), 0)::bigint
           as past_type_rows,
       count(*) filter (is_current) as current_count,
       (sum(list_sum([s.stat_value for s in stats])) filter (is_current))::bigint as current_rating
from changes group by all
