-- The inserted records that have an id.
from ({{staged_records}}) where change_action = 'INSERT' and id is not null
