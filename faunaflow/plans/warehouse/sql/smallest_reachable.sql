-- For each node of links(a, b), the smallest node that a chain of links leads to.
with recursive both_ways as (select a, b from links union select b, a from links),
reach(node, other) as (
    select a, a from both_ways
    union
    select b, other from reach join both_ways on a = node where other < b
)
select node, min(other) as component from reach group by node
