with known as (
    select *, count(*) over (partition by move_id) as knowers
    from (select distinct * from creature_moves)
)
select a.move_id as move_id_a, b.move_id as move_id_b, count(*) as shared_count,
       count(*) / (a.knowers + b.knowers - count(*)) as jaccard,
       count(*) * (select count(distinct creature_id) from known) / (a.knowers * b.knowers) as lift
from known a join known b on a.creature_id = b.creature_id and a.move_id < b.move_id
group by a.move_id, b.move_id, a.knowers, b.knowers
