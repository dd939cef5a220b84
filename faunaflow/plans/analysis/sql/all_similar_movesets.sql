-- Every pair that the approximate search for similar move sets is allowed to return.
with large as (from ({{move_sets}}) where len(moves) >= 8),
known as (select creature_id, len(moves) as size, unnest(moves) as move_id from large)
select a.creature_id as creature_id_a, b.creature_id as creature_id_b,
       count(*)::int as shared_count,
       count(*) / (a.size + b.size - count(*)) as jaccard
from known a join known b on a.move_id = b.move_id and a.creature_id < b.creature_id
group by a.creature_id, b.creature_id, a.size, b.size
having 5 * count(*) >= 4 * (a.size + b.size - count(*))
