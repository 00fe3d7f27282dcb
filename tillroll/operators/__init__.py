"""DataFrame operators. Each takes and returns a DataFrame and only builds a
plan; nothing runs until an action."""
