-- The bridge rows that the change feed gives.
with records as ({{staged_inserts}}),
members as ({{known_members}})
from ({{resolved_facts}})
