"""Named jobs: each reads its input tables from a table folder and returns a DataFrame."""
