-- The changes of the feed, with the keys of their records.
select *, {{record_keys}}
from (select *, try_cast(json_data as json) as record from staged_changes)
