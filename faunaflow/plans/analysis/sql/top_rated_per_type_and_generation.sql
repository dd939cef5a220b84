select generation_id, type_id,
       row_number() over (
           partition by generation_id, type_id order by stat_rating desc, creature_id
       )::int as position,
       creature_id, stat_rating
from ({{distinct_holdings}}) join ({{stat_ratings}}) using (creature_id)
qualify position <= 10
