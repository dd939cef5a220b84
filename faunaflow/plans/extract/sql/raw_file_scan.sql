select file_path, kind, status, id, name, species,
       if(kind = 'creature', len(types), null)::int as type_count,
       if(kind = 'creature', len(moves), null)::int as move_count,
       if(kind = 'creature', len(stats), null)::int as stat_count,
       if(kind = 'creature', len(past_types), null)::int as past_count,
       len(members)::int as member_count
from ({{scanned_raw_files}})
