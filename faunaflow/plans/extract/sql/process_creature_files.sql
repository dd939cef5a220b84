with records as (from ({{scanned_raw_files}}) where status = 'ok')
select file_path as source_path, file_name, position,
       to_json(struct_pack(
           id, name, types, moves, stats, generation := generation_id, past_types
       ))::varchar as record
from ({{records_in_files}}) where kind = 'creature'
