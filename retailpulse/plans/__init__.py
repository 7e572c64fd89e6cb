"""Plans that combine several operators: headline rows, reviews, table builds and refreshes."""
