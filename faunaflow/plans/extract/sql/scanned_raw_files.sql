-- The current raw files of the five loaded kinds, with their status and their records' keys.
with paths as (
    select kind, unnest(['id', 'name'] || more) as path
    from (values
        ('type', []), ('move', []), ('stat', []),
        ('generation', ['species', 'species[]']),
        ('creature', [
            'types', 'types[]', 'moves', 'moves[]',
            'stats', 'stats[]', 'stats[].stat_name', 'stats[].stat_value', 'species', 'generation',
            'past_types', 'past_types[]', 'past_types[].generation_name',
            'past_types[].types', 'past_types[].types[]'
        ])
    ) shapes(kind, more)
),
files as (
    from raw_files where not ends_with(file_path, '/')
    qualify row_number() over (partition by file_path order by written_at desc, write_id desc) = 1
),
texts as (
    select file_path as text_id, kind, try_cast(file_text as json) as doc
    from files where kind in (select kind from paths)
),
checked as (
    select text_id as file_path, kind, doc,
           case when json_type(doc) is distinct from 'OBJECT' then 'unreadable'
                when text_id in (select text_id from ({{shape_problems}})) then 'incomplete'
                else 'ok' end as status
    from texts
)
select file_path, kind, status, {{record_keys}},
       if(kind = 'creature', record ->> '$.species', null) as species,
       if(kind = 'generation', record ->> '$.species[*]', null) as members
from (select *, if(status = 'ok', doc, null) as record from checked)
