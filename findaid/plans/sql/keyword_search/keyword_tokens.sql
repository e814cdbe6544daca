SELECT row_id, [t FOR t IN all_tokens IF NOT list_contains(stop, t)] AS tokens,
    (len(all_tokens) - len(tokens))::INT AS stopped
FROM (SELECT *, (SELECT coalesce(list(word), []) FROM stop_words) AS stop FROM keyword_token_lists(listings))
