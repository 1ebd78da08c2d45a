SELECT env, item_id, position, token, tags FROM tokens
