SELECT id, tag, unnest(range(len(rank))) AS entry_index, unnest(rank_id) AS user_id, unnest(rank) AS rank,
       len(rank_id) AS entries, unnest(rank_id) IS NOT DISTINCT FROM accept_id AS is_accepted, week
FROM tagged_contests
