-- The publishable records with their places in files of 100.
select *, 'processed_' || kind || '_part_' || (place // 100 + 1) || '.json' as file_name,
       (place % 100 + 1)::int as position
from (
    select *, row_number() over (partition by kind order by file_path) - 1 as place
    from ({{records_with_generation}})
)
