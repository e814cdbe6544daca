SELECT facet, provider, generate_subscripts(item_ids, 1) AS place, unnest(item_ids) AS item_id FROM facet_hit_lists
