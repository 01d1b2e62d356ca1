WITH $shared_keys
FROM shared_keys
