-- Two records are the same JSON value if they have the same scalars and containers at the same
-- paths.
with contents as (
    select file_path, position,
           list_sort(list([node.fullkey, node.type, node.atom::varchar])) as nodes
    from ({{landed_records}}), json_tree(record) node
    group by all
),
origins as (
    select file_path, kind, min({arrived_at: arrived_at, path: file_path}) over (
        partition by kind, nodes
    ) as origin
    from contents join landing_files using (file_path)
)
select file_path, kind, min(origin).path as first_path, count(*)::int as record_count
from origins group by file_path, kind
having bool_and(origin.path != file_path)
