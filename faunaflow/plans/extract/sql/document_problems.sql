-- What the successful responses of the five loaded kinds lack.
with paths as (
    select kind, unnest(['id', 'name'] || more) as path
    from (values
        ('type', []), ('move', []), ('stat', []),
        ('generation', ['creature_species', 'creature_species[]', 'creature_species[].name']),
        ('creature', [
            'species', 'species.name',
            'types', 'types[]', 'types[].type', 'types[].type.name',
            'moves', 'moves[]', 'moves[].move', 'moves[].move.name',
            'stats', 'stats[]', 'stats[].base_stat', 'stats[].stat', 'stats[].stat.name',
            'past_types', 'past_types[]', 'past_types[].generation',
            'past_types[].generation.name', 'past_types[].types', 'past_types[].types[]',
            'past_types[].types[].type', 'past_types[].types[].type.name'
        ])
    ) shapes(kind, more)
),
texts as (
    select response_id as text_id, kind, doc
    from ({{parsed_responses}}) where kind in (select kind from paths)
)
from ({{shape_problems}})
