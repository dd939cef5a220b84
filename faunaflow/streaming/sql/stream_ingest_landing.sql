select file_path as filename, position::int as position, kind, id, name,
       record::varchar as json_data
from ({{landed_records}})
