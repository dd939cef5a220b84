with records as (from ({{scanned_raw_files}}) where status = 'ok')
select kind, file_name, count(*)::int as record_count,
       min(file_path) as first_path, max(file_path) as last_path,
       to_json(list(struct_pack(id, name) order by position))::varchar as content
from ({{records_in_files}}) where kind != 'creature'
group by all
