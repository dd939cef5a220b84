select change_id, id as creature_id, name, generation as generation_id, filename, amnd_user,
       amnd_date
from ({{staged_inserts}}) where kind = 'creature'
