"""DataFrame transformations, from raw records to one row of features per city."""
