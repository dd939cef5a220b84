-- Each creature's last insert or delete.
from ({{staged_records}})
where kind = 'creature' and change_action in ('INSERT', 'DELETE') and id is not null
qualify row_number() over (partition by id order by change_id desc) = 1
