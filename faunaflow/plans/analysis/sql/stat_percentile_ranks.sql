select *, percent_rank() over (stat order by stat_value) as percentile_rank,
       (stat_value - avg(stat_value) over stat) / nullif(stddev_pop(stat_value) over stat, 0)
           as z_score
from ({{stat_values}})
window stat as (partition by stat_id)
