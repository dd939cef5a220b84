with records as (
    select kind, id, to_json({id: id, name: name})::varchar as record from ({{smallest_names}})
    union all select 'creature', creature_id, record from ({{export_creature_records}})
)
select kind, 'processed_' || kind || '_part_' || (place // 100 + 1) || '.json' as file_name,
       count(*) as record_count, min(id) as first_id, max(id) as last_id,
       sha256('[' || string_agg(record, ',' order by id) || ']') as sha256
from (select *, row_number() over (partition by kind order by id) - 1 as place from records)
group by all
