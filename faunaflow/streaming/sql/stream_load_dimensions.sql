select change_id, kind, id, name, filename, amnd_user, amnd_date
from ({{staged_inserts}}) where kind in ('generation', 'type', 'move', 'stat')
