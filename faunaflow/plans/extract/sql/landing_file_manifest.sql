select file_path, split_part(file_path, '/', -1) as base_name,
       case when base_name = '' then 'marker'
            when kind not in ('creature', 'generation', 'type', 'move', 'stat')
              or not starts_with(base_name, 'processed_' || kind)
              or not ends_with(base_name, '.json') then 'ignored'
            when json_valid(file_text) then 'loadable' else 'unreadable' end as status,
       try_cast(regexp_extract(
           base_name, '^processed_' || regexp_escape(kind) || '_part_([0-9]{1,18})\.json$', 1
       ) as bigint) as part_number,
       case when status != 'loadable' then null
            when json_type(file_text) = 'ARRAY' then json_array_length(file_text)::bigint
            else 1 end as record_count
from landing_files
