-- The latest complete document of each kind and name.
select *, count(*) over (partition by kind, file_path) as write_count
from ({{trimmed_documents}})
qualify row_number() over (
    partition by kind, file_path order by fetched_at desc, response_id desc
) = 1
