"""DataFrame operators.  Each takes a DataFrame and column names and returns a
DataFrame, so they compose with ``df.transform``; nothing is collected."""
